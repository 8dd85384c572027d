"""Word lists looked up inside a row, without exploding its tokens or joining them."""

from __future__ import annotations

import json
import zlib
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Most words a list may have. It is part of the plan and held by every task; scorers' lexicons have thousands.
MAX_WORDS = 500_000


def word_lookup(words: DataFrame) -> Callable[[Column], Column]:
    """A function from a token to its entry in ``words``: a struct of all columns but the first, or null.

    The first column is the word; null words are left out and each word may stand only once. The
    list becomes a constant of the plan, dealt into as many small maps as it has words, since a map
    is searched from its start. Longer lists than ``MAX_WORDS`` raise a ``ValueError``.
    """
    word, *values = words.columns
    rows = words.where(F.col(word).isNotNull()).limit(MAX_WORDS + 1).collect()
    if len(rows) > MAX_WORDS:
        raise ValueError(f"a word list may have at most {MAX_WORDS} words")
    size = max(len(rows), 1)
    maps: list[dict] = [{} for _ in range(size)]
    for row in rows:
        maps[zlib.crc32(row[word].encode()) % size][row[word]] = {c: row[c] for c in values}
    entry = ", ".join(f"`{c}`: {words.schema[c].dataType.simpleString()}" for c in values)
    table = F.from_json(F.lit(json.dumps(maps)), f"array<map<string, struct<{entry}>>>")
    return lambda token: F.try_element_at(F.get(table, (F.crc32(token) % size).cast("int")), token)
