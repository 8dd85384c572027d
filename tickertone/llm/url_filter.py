"""URL rules served by a cascade of Bloom filters instead of joins.

A rule is a host (which also covers its subdomains) and the start of a path. Every
URL yields the few keys by which a rule could fit it; all such keys of the corpus
are the key universe. The first filter encodes the listed keys, the next the keys
of the universe that the first lets through by mistake, the next the listed keys
that the second lets through, and so on until no mistake is left. Membership is then
exact for every key of the corpus, and judging a URL needs no join.

A URL that is null or has no ``://`` has an empty host and path, which no rule fits.
Repeated rows are judged alike; repeated rules count once, and where one key is both
allowed and blocked, the block wins. Extra columns pass through unchanged.
"""

from __future__ import annotations

import string
from collections.abc import Iterable
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickertone.llm.staging import settled

#: Bits per key and hashes per key of each filter; about one key in 100 passes by mistake.
BITS_PER_KEY = 10
HASHES = 7
#: Hashes keep 40 bits each, so that sums of them stay far from overflow.
MASK = (1 << 40) - 1
MAX_LEVELS = 64
LEAST_WORDS = 16


class Rule(NamedTuple):
    host: str
    path: str
    verdict: str


class Shape(NamedTuple):
    """What the listed keys allow: the most host labels and the lengths of paths."""

    labels: int
    lengths: list[int]


def host_and_path(url: Column) -> tuple[Column, Column]:
    """The host, with A-Z lower-cased, and the path of a URL."""
    part = lambda k: F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)([^?#]*)", k), F.lit(""))
    return F.translate(part(1), string.ascii_uppercase, string.ascii_lowercase), part(2)


def candidate_keys(host: Column, path: Column, shape: Shape) -> Column:
    """Keys by which a rule of this shape could fit, longest first."""
    labels = F.split(host, r"\.")
    hosts = F.transform(F.sequence(F.greatest(F.size(labels) - F.lit(shape.labels - 1), F.lit(1)), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels) - i + 1), "."))
    starts = F.filter(F.array(*(F.when(F.length(path) >= n, F.substring(path, 1, n)) for n in shape.lengths)), lambda p: p.isNotNull())
    keys = F.flatten(F.transform(hosts, lambda h: F.transform(starts, lambda p: F.concat(h, p))))
    return F.when(host == "", F.array().cast("array<string>")).otherwise(F.array_sort(keys, lambda a, b: F.length(b) - F.length(a)))


def _hashes(key: Column) -> tuple[Column, Column]:
    return F.xxhash64(key).bitwiseAND(F.lit(MASK)), F.xxhash64(F.lit(1), key).bitwiseAND(F.lit(MASK))


def _slots(level: int, words: int) -> int:
    """Bits in use: another number at each level, so that keys which clash at one part at the next."""
    return words * 64 - 1 - 2 * level


def _passes(level: int, bits: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    found = np.ones(len(a), bool)
    for i in range(level * HASHES, (level + 1) * HASHES):
        at = (a + i * b) % _slots(level, len(bits))
        found &= (bits[at >> 6] >> (at & 63).astype(np.uint64)) & np.uint64(1) == 1
    return found


def member(cascade: list[np.ndarray], a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Which keys, given by their hashes, are listed: those that stop at a filter of even depth or pass all."""
    alive, listed = np.arange(len(a)), np.zeros(len(a), bool)
    for level, bits in enumerate(cascade):
        passed = _passes(level, bits, a[alive], b[alive])
        listed[alive[~passed]] = level % 2 == 1
        alive = alive[passed]
    listed[alive] = len(cascade) % 2 == 1
    return listed


def build_cascade(universe: DataFrame, listed: DataFrame) -> list[np.ndarray]:
    """Filters that tell listed keys from all others of the universe; both tables have one column ``key``.

    The filters grow with the listed keys and hardly with the universe: about 10 bits
    for each listed key, and a hundredth of the universe's bits at the second level.
    """
    spark = universe.sparkSession
    tag = lambda df: df.select("key", *(h.alias(n) for n, h in zip("ab", _hashes(F.col("key")), strict=True)))
    inside = tag(listed.dropDuplicates(["key"]))
    outside = tag(universe.dropDuplicates(["key"]).join(listed, "key", "left_anti"))
    cascade: list[np.ndarray] = []
    while (n := inside.count()) and len(cascade) < MAX_LEVELS:
        level, words = len(cascade), max(LEAST_WORDS, -(-n * BITS_PER_KEY // 64))
        at = F.explode(F.array(*((F.col("a") + F.lit(i) * F.col("b")) % F.lit(_slots(level, words)) for i in range(level * HASHES, (level + 1) * HASHES))))
        set_words = inside.select(at.alias("at")).groupBy((F.col("at") / 64).cast("long").alias("word")).agg(F.expr("bit_or(shiftleft(1L, cast(at % 64 as int)))").alias("bits")).toPandas()
        bits = np.zeros(words, np.uint64)
        bits[set_words["word"].to_numpy(np.int64)] = set_words["bits"].to_numpy(np.int64).view(np.uint64)
        cascade.append(bits)
        shared = spark.sparkContext.broadcast(bits)
        passes = F.pandas_udf(lambda a, b, level=level, shared=shared: pd.Series(_passes(level, shared.value, a.to_numpy(), b.to_numpy())), "boolean")
        inside, outside = settled(outside.where(passes("a", "b"))), inside
    if n:
        raise ValueError("two different keys have equal hashes")
    return cascade


def judge_urls(pages: DataFrame, rules: Iterable[Rule], default: str = "allow", url: str = "url") -> DataFrame:
    """Add host, path, the longest rule that fits (null if none) and its verdict to each row.

    URLs that no rule fits get ``default``.
    """
    rules = sorted(set(rules))
    spark = pages.sparkSession
    kept = [c for c in pages.columns if c not in ("host", "path", "rule", "verdict")]
    host, path = host_and_path(F.col(url))
    split = pages.select(*(f"`{c}`" for c in kept), host.alias("host"), path.alias("path"))
    if not rules:
        return split.withColumns({"rule": F.lit(None).cast("string"), "verdict": F.lit(default)})
    shape = Shape(max(r.host.count(".") + 1 for r in rules), sorted({len(r.path) for r in rules}))
    keys = candidate_keys(F.col("host"), F.col("path"), shape)
    universe = settled(split.select(F.explode(keys).alias("key")).distinct())
    cascades = {}
    for verdict in ("block", "allow"):
        listed = [(r.host + r.path,) for r in rules if r.verdict == verdict]
        cascades[verdict] = build_cascade(universe, spark.createDataFrame(listed, "key string"))
    shared = spark.sparkContext.broadcast(cascades)

    def first_listed(a: pd.Series, b: pd.Series) -> pd.Series:
        """Position of the first listed key, counted from 1: positive if blocked, negative if allowed, else 0."""
        sizes = a.map(len).to_numpy()
        if not sizes.sum():
            return pd.Series(np.zeros(len(a), np.int32))
        x, y = np.concatenate(a.to_numpy()).astype(np.int64), np.concatenate(b.to_numpy()).astype(np.int64)
        blocked, allowed = member(shared.value["block"], x, y), member(shared.value["allow"], x, y)
        row, hits = np.repeat(np.arange(len(a)), sizes), np.flatnonzero(blocked | allowed)
        rows, first = np.unique(row[hits], return_index=True)
        at, out = hits[first], np.zeros(len(a), np.int32)
        out[rows] = (at - (np.cumsum(sizes) - sizes)[rows] + 1) * np.where(blocked[at], 1, -1)
        return pd.Series(out)

    look = F.pandas_udf(first_listed, "int")
    found = split.withColumn("_keys", keys).withColumn("_at", look(F.transform("_keys", lambda k: _hashes(k)[0]), F.transform("_keys", lambda k: _hashes(k)[1])))
    return found.select(
        *(f"`{c}`" for c in kept), "host", "path",
        F.when(F.col("_at") != 0, F.get("_keys", F.abs("_at") - 1)).alias("rule"),
        F.when(F.col("_at") > 0, "block").when(F.col("_at") < 0, "allow").otherwise(default).alias("verdict"),
    )
