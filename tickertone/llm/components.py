"""Connected components, of links in memory and of links in a table of any size."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickertone.llm.staging import settled


def roots(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The smallest number that each of the nodes 0 to ``n`` - 1 reaches over the links a-b."""
    root = np.arange(n)
    while True:
        low = np.minimum(root[a], root[b])
        before = root.copy()
        for side in (a, b):
            np.minimum.at(root, root[side], low)
            np.minimum.at(root, side, low)
        root = root[root]
        if np.array_equal(root, before):
            return root


def connected(links: DataFrame) -> DataFrame:
    """Columns ``node`` and ``component``, the smallest node it reaches, for nodes with links.

    ``links`` has columns ``a`` and ``b``. Links are turned towards ever smaller nodes,
    alternately for the larger and the smaller neighbours of each node, until every node
    hangs on the smallest of its component; the steps grow with the logarithm of the
    longest chain. Minima are aggregated before the shuffle, so a node with very many
    links is no burden, and the table is settled at every step.
    """
    edge = lambda df, a, b: df.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).where("a > b").distinct()
    links, before = settled(edge(links, F.col("a"), F.col("b"))), None
    while True:
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component")).unionAll(links.select("b", "b").distinct())
        before = state
        both = links.unionAll(links.select("b", "a"))
        lowest = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("low"))
        links = edge(both.where("b > a").join(lowest, "a"), F.col("b"), F.col("low"))
        lowest = links.groupBy("a").agg(F.min("b").alias("low"))
        links = settled(edge(links.join(lowest, "a").select("a", "b", "low").select(F.explode(F.array("a", "b")).alias("n"), "low"), F.col("n"), F.col("low")))
