"""Code length of texts by a byte model by context-tree weighting.

Each byte is coded as eight binary choices. For each choice the tree holds, at every
depth from no context to the five bytes before, how often it went either way in the
training texts. Krichevsky-Trofimov estimates of all depths are mixed by how well they
would have coded those texts. Every context of the training texts is kept, so the model grows with them.

The tree never stands in one place. Sequences of six bytes are dealt into shards by the three bytes of
context nearest to the last, so a shard holds whole branches. Only contexts of up to two bytes, of which there
are never more than 65,793, are weighed on the driver. A block of documents asks for each of its distinct sequences once.

Beside it stands a base score: the text under word frequencies with add-one smoothing.
Both take A-Z as a-z and end each text with one symbol of its own. A null text is empty. Rows
without a key are scored but not learnt from. Repeated rows count each time.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickertone.llm.repeats import packed, unpacked
from tickertone.llm.staging import in_blocks, settled, text_bytes
from tickertone.llm.text import LOWER, mixed, owners, pieces, sums, utf8, words

DEPTH = 5
#: Contexts of up to so many bytes are weighed together, longer ones in shards.
TOP = 2
#: There is one shard for so many bytes of text, beside the least number.
SHARD_BYTES, LEAST_SHARDS = 16 << 20, 32
#: Texts scored at once: their number has 16 bits beside six bytes.
TEXTS_AT_ONCE = 1 << 16
#: Log probabilities are added up between shards as whole numbers of this fraction, so their order doesn't matter.
FRACTION = 2.0**-20


class Branches(NamedTuple):
    """Binary choices with their contexts: sorted keys at the deepest level, and for each level above too the row of each key."""

    keys: np.ndarray
    rows: list[np.ndarray]
    parents: list[np.ndarray]
    choices: list[tuple[np.ndarray, np.ndarray]]


class Top(NamedTuple):
    """The weighed short contexts: chances of a one at each depth, and what the deepest pass on to longer contexts."""

    keys: np.ndarray
    rows: list[np.ndarray]
    chances: list[np.ndarray]
    before: np.ndarray
    share: np.ndarray


def grams(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Each byte below the bytes before it, the nearest highest, packed in a number, and the text it is from; zeros surround each text."""
    data, offsets = utf8(column)
    n = len(offsets) - 1
    padded = np.zeros(len(data) + n * (DEPTH + 1), np.uint64)
    doc = np.repeat(np.arange(n), np.diff(offsets))
    padded[np.arange(len(data)) + (doc + 1) * DEPTH + doc] = LOWER[data]
    joined = np.zeros(len(padded), np.uint64)
    for back in (*range(1, DEPTH + 1), 0):
        joined <<= np.uint64(8)
        joined[back:] |= padded[: len(padded) - back]
    number = np.repeat(np.arange(n), np.diff(offsets) + DEPTH + 1)
    first = offsets[:-1] + np.arange(n) * (DEPTH + 1)
    inside = np.ones(len(padded), bool)
    for i in range(DEPTH):
        inside[first + i] = False
    return joined[inside], number[inside]


def counted(packed: np.ndarray, weights: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Distinct values in order, with their number or sum of weights."""
    if weights is not None:
        order = np.argsort(packed)
        packed, weights = packed[order], weights[order]
    else:
        packed = np.sort(packed)
    edges = np.flatnonzero(np.concatenate(([True], packed[1:] != packed[:-1]))) if len(packed) else np.zeros(0, int)
    n = np.diff(np.concatenate((edges, [len(packed)]))) if weights is None else np.add.reduceat(weights, edges) if len(edges) else weights
    return packed[edges], n


def log_gamma(x: np.ndarray) -> np.ndarray:
    """Natural logarithm of the gamma function for x >= 0.5, by Stirling's series at x + 5."""
    y = x + 5
    return (y - 0.5) * np.log(y) - y + 0.5 * np.log(2 * np.pi) + 1 / (12 * y) - 1 / (360 * y**3) - np.log(x * (x + 1) * (x + 2) * (x + 3) * (x + 4))


def log_estimate(zeros: np.ndarray, ones: np.ndarray) -> np.ndarray:
    """Log probability of so many zeros and ones in any one order, by Krichevsky and Trofimov."""
    return log_gamma(zeros + 0.5) + log_gamma(ones + 0.5) - np.log(np.pi) - log_gamma(zeros + ones + 1)


def evidence(choices: list[tuple[np.ndarray, np.ndarray]], parents: list[np.ndarray], inside: np.ndarray | None = None) -> list[np.ndarray]:
    """Log probability of the training choices in each context by the mixture of it and all longer ones.

    ``parents`` has for each depth the rows' contexts one byte shorter, in order. ``inside`` adds up what
    contexts longer than the deepest given have found; without it there are none.
    """
    found: list[np.ndarray] = []
    for d in range(len(choices) - 1, -1, -1):
        own = log_estimate(*choices[d])
        if found:
            inside = np.add.reduceat(found[0], np.flatnonzero(np.diff(parents[d + 1], prepend=-1))) if len(own) else own
        found.insert(0, own if inside is None else np.logaddexp(own, inside) - np.log(2))
    return found


def weigh(choices: list[tuple[np.ndarray, np.ndarray]], parents: list[np.ndarray], inside: np.ndarray | None = None, above: tuple | None = None) -> tuple[list[np.ndarray], tuple]:
    """Chance of a one at each depth's contexts, and what the deepest pass on: the chance mixed so far and the share left.

    ``above`` is what shorter contexts pass on to the first depth given.
    """
    total, found = evidence(choices, parents, inside), []
    before, share = above or (np.zeros_like(total[0]), np.ones_like(total[0]))
    for d, (zeros, ones) in enumerate(choices):
        if d:
            before, share = before[parents[d]], share[parents[d]]
        estimate = (ones + 0.5) / (zeros + ones + 1)
        found.append(before + share * estimate)
        if d < len(choices) - 1 or inside is not None:
            own = np.exp(log_estimate(zeros, ones) - np.log(2) - total[d])
            before, share = before + share * own * estimate, share * (1 - own)
    return found, (before, share)


def branches(keys: np.ndarray, zeros: np.ndarray, ones: np.ndarray, depth: int, first: int) -> Branches:
    """Counts at all depths from ``first`` to ``depth``; a key is a choice's number above its context."""
    order = np.argsort(keys)
    keys, counts = keys[order], (zeros[order], ones[order])
    rows, parents, choices = [], [], []
    for d in range(first, depth + 1):
        shorter = keys >> np.uint64(8 * (depth - d))
        new = np.append(True, shorter[1:] != shorter[:-1])[: len(keys)]
        edges = np.flatnonzero(new)
        parents.append(rows[-1][edges] if rows else np.zeros(len(edges), int))
        rows.append(np.cumsum(new) - 1)
        choices.append(tuple(np.add.reduceat(c, edges).astype(float) if len(edges) else c.astype(float) for c in counts))
    keys = keys[edges]
    return Branches(keys, [r[edges] for r in rows], parents, choices)


def choice(gram: np.ndarray, level: int) -> tuple[np.ndarray, np.ndarray]:
    """The key of one of the eight choices that lead to each last byte, numbered as in a heap from 1, and how it went."""
    byte = gram & np.uint64(255)
    return (byte | np.uint64(256)) >> np.uint64(8 - level) << np.uint64(8 * DEPTH) | gram >> np.uint64(8), (byte >> np.uint64(7 - level) & np.uint64(1)).astype(bool)


def long_branches(gram: np.ndarray, n: np.ndarray, level: int) -> Branches:
    keys, one = choice(gram, level)
    return branches(keys, np.where(one, 0, n), np.where(one, n, 0), DEPTH, TOP + 1)


def summary(gram: np.ndarray, n: np.ndarray) -> pa.Table:
    """What a shard's long contexts tell the short ones: counts, and log probabilities as whole numbers."""
    out = []
    for level in range(8) if len(gram) else []:
        b = long_branches(gram, n, level)
        first = np.flatnonzero(np.diff(b.rows[0], prepend=-1))
        short = b.keys[first] >> np.uint64(8 * (DEPTH - TOP))
        edges = np.flatnonzero(np.append(True, short[1:] != short[:-1]))
        found = np.rint(evidence(b.choices, b.parents)[0] / FRACTION)
        out.append([short[edges], *(np.add.reduceat(x.astype(np.int64), edges) for x in (*b.choices[0], found))])
    columns = [np.concatenate(c).astype(np.int64) for c in zip(*out, strict=True)] or [np.zeros(0, np.int64)] * 4
    return pa.table(dict(zip(("key", "zeros", "ones", "inside"), columns, strict=True)))


def weigh_top(found: pa.Table) -> Top:
    """Weigh the short contexts, given the sums of all shards."""
    found = found.sort_by("key")
    keys, zeros, ones, inside = (found[c].to_numpy() for c in ("key", "zeros", "ones", "inside"))
    b = branches(keys.astype(np.uint64), zeros, ones, TOP, 0)
    chances, (before, share) = weigh(b.choices, b.parents, inside * FRACTION)
    return Top(b.keys, b.rows, chances, before, share)


def look_up(keys: np.ndarray, rows: list[np.ndarray], chances: list[np.ndarray], asked: np.ndarray) -> np.ndarray:
    """The chance at the longest context that a choice was seen in; NaN if there is none at these depths."""
    out = np.full(len(asked), np.nan)
    if len(keys):
        at = np.searchsorted(keys, asked)
        after, ahead = at.clip(max=len(keys) - 1), (at - 1).clip(min=0)
        apart, other = keys[after] ^ asked, keys[ahead] ^ asked
        at, apart = np.where(apart <= other, after, ahead), np.minimum(apart, other)
        for back in range(len(rows)):
            some = np.flatnonzero(np.isnan(out) & (apart < np.uint64(1 << 8 * back)))
            out[some] = chances[-1 - back][rows[-1 - back][at[some]]]
    return out


def log_chances(top: Top, gram: np.ndarray, n: np.ndarray, asked: np.ndarray) -> np.ndarray:
    """The log10 probability of each asked sequence's last byte after the others, from a shard's training counts."""
    total = np.zeros(len(asked))
    for level in range(8):
        b = long_branches(gram, n, level)
        first = np.flatnonzero(np.diff(b.rows[0], prepend=-1))
        at = np.searchsorted(top.keys, b.keys[first] >> np.uint64(8 * (DEPTH - TOP)))
        chances, _ = weigh(b.choices, b.parents, above=(top.before[at], top.share[at]))
        keys, one = choice(asked, level)
        chance = look_up(b.keys, b.rows, chances, keys)
        some = np.flatnonzero(np.isnan(chance))
        chance[some] = np.nan_to_num(look_up(top.keys, top.rows, top.chances, keys[some] >> np.uint64(8 * (DEPTH - TOP))), nan=0.5)
        total += np.log10(np.where(one, chance, 1 - chance))
    return total


def gather(table: pa.Table, shards: int) -> pa.Table:
    """A block's distinct sequences with their number in training texts, packed for each shard."""
    found = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
    for piece in pieces(table.to_batches()):
        gram, doc = grams(piece["text"])
        learn = piece["learn"].to_numpy(zero_copy_only=False).astype(np.uint64)
        for side, values in zip(found, counted(gram << np.uint64(1) | learn[doc]), strict=True):
            side.append(values)
    both, n = map(np.concatenate, found)
    gram, n = counted(both >> np.uint64(1), np.where(both & np.uint64(1), n, 0))
    shard = (mixed(gram >> np.uint64(8 * (DEPTH - TOP))) % np.uint64(shards)).astype(np.int32)
    order = np.argsort(shard, kind="stable")
    edges = np.flatnonzero(np.diff(shard[order], prepend=-1, append=shards))
    parts = [order[a:b] for a, b in zip(edges[:-1], edges[1:], strict=True)]
    return pa.table({
        "block": pa.array([table["block"][0].as_py()] * len(parts), pa.int32()), "shard": shard[order][edges[:-1]],
        "packed": pa.array([packed({"step": np.diff(gram[p], prepend=np.uint64(0)), "n": n[p].astype(np.int32)}) for p in parts], pa.binary()),
    })


def received(table: pa.Table) -> tuple[list[np.ndarray], np.ndarray, np.ndarray]:
    """The sequences each block sent to a shard, and all that training texts have, with their number."""
    parts = [unpacked(p) for p in table["packed"].to_pylist()]
    asked = [np.cumsum(p["step"].to_numpy()) for p in parts]
    gram, n = counted(np.concatenate(asked), np.concatenate([p["n"].to_numpy() for p in parts]).astype(np.int64))
    return asked, gram[n > 0], n[n > 0]


def gram_values(blocks: DataFrame, shards: int) -> DataFrame:
    """For each block, in packed rows, the log10 probability of each of its distinct sequences."""
    sent = settled(blocks.groupBy("block").applyInArrow(lambda table: gather(table, shards), "block int, shard int, packed binary"))
    told = sent.groupBy("shard").applyInArrow(lambda table: summary(*received(table)[1:]), "key long, zeros long, ones long, inside long")
    top = blocks.sparkSession.sparkContext.broadcast(weigh_top(told.groupBy("key").agg(*(F.sum(c).alias(c) for c in ("zeros", "ones", "inside"))).toArrow()))

    def answer(table: pa.Table) -> pa.Table:
        asked, gram, n = received(table)
        distinct = np.unique(np.concatenate(asked))
        value = log_chances(top.value, gram, n, distinct).astype(np.float32)
        return pa.table({"block": table["block"], "packed": pa.array([packed({"step": np.diff(a, prepend=np.uint64(0)), "value": value[np.searchsorted(distinct, a)]}) for a in asked], pa.binary())})

    return sent.groupBy("shard").applyInArrow(answer, "block int, packed binary")


def log_probabilities(gram: np.ndarray, value: np.ndarray, column: pa.Array) -> np.ndarray:
    """The log10 probability of each text with its end, given the value of each sequence in it."""
    out = [np.zeros(0)]
    for first in range(0, len(column), TEXTS_AT_ONCE):
        part = column.slice(first, TEXTS_AT_ONCE)
        found, doc = grams(part)
        both = np.sort(found << np.uint64(16) | doc.astype(np.uint64))
        distinct, n = counted(both >> np.uint64(16))
        out.append(np.bincount((both & np.uint64(TEXTS_AT_ONCE - 1)).astype(int), np.repeat(value[np.searchsorted(gram, distinct)], n), minlength=len(part)))
    return np.concatenate(out)


def score_texts(docs: DataFrame, learn: Column) -> DataFrame:
    """Score each row of ``docs`` (doc_id, text) with what the rows for which ``learn`` is true teach.

    Adds n_tokens, n_known, train_tokens, base_score and score. Documents are dealt into blocks;
    a block asks for the count of each of its distinct words once, so common words cost one row for each block.
    """
    total = text_bytes(docs)
    blocks = in_blocks(docs.select("doc_id", "text", F.coalesce(learn, F.lit(False)).alias("learn")), total=total)

    def ask(table: pa.Table) -> pa.Table:
        found = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
        for piece in pieces(table.to_batches()):
            w = words(*_lowered(piece["text"]))
            for side, values in zip(found, counted(w.hashes, piece["learn"].to_numpy(zero_copy_only=False).astype(np.int64)[owners(w.bounds)]), strict=True):
                side.append(values)
        word, n = counted(*map(np.concatenate, found))
        return pa.table({"block": pa.array(np.full(len(word), table["block"][0].as_py()), pa.int32()), "word": word.view(np.int64), "n": pa.array(n, pa.int32())})

    def answer(texts: pa.Table, answers: pa.Table) -> pa.Table:
        parts = [unpacked(p) for p in answers["packed"].drop_null().to_pylist()]
        gram, value = (np.concatenate(x) for x in zip(*((np.cumsum(p["step"].to_numpy()), p["value"].to_numpy()) for p in parts), strict=True))
        order = np.argsort(gram)
        gram, value = gram[order], value[order].astype(float)
        counts = answers.filter(pc.is_null(answers["packed"]))
        word, n = counts["word"].to_numpy().view(np.uint64), counts["n"].to_numpy()
        order = np.argsort(word)
        word, n = word[order], n[order]
        new = [float((1 / counts["blocks"].to_numpy()[counts["n"].to_numpy() > 0]).sum())]
        out = []
        for piece in pieces(texts.to_batches()):
            w = words(*_lowered(piece["text"]))
            times = n[np.searchsorted(word, w.hashes)] if len(word) else np.zeros(0)
            out.append(pa.table({
                "doc_id": piece["doc_id"], "learn": piece["learn"], "words": np.diff(w.bounds),
                "known": sums((times > 0).astype(np.int64), w.bounds), "base": sums(np.log10(times + 1.0), w.bounds),
                "score": log_probabilities(gram, value, piece["text"]), "vocabulary": np.array((new + [0.0] * len(piece))[: len(piece)]),
            }))
            new = []
        return pa.concat_tables(out)

    asked = blocks.groupBy("block").applyInArrow(ask, "block int, word long, n int")
    everywhere = Window.partitionBy("word")
    answered = asked.select("block", "word", F.sum("n").over(everywhere).alias("n"), F.count("*").over(everywhere).alias("blocks"))
    answered = answered.unionByName(gram_values(blocks, LEAST_SHARDS + total // SHARD_BYTES), allowMissingColumns=True)
    found = settled(blocks.groupBy("block").cogroup(answered.groupBy("block")).applyInArrow(answer, "doc_id long, learn boolean, words long, known long, base double, score double, vocabulary double"))
    ends, tokens, vocabulary = found.agg(F.count_if("learn"), F.sum(F.when(F.col("learn"), F.col("words") + 1)), F.sum("vocabulary")).first()
    tokens, vocabulary = tokens or 0, round(vocabulary or 0) + (ends > 0)
    return found.select(
        "doc_id", (~F.col("learn")).alias("held_out"), (F.col("words") + 1).alias("n_tokens"), (F.col("known") + int(ends > 0)).alias("n_known"),
        F.lit(tokens).cast("long").alias("train_tokens"),
        (F.col("base") + F.log10(F.lit(ends + 1.0)) - (F.col("words") + 1) * F.log10(F.lit(float(tokens + vocabulary + 1)))).alias("base_score"), "score",
    )


def _lowered(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    data, offsets = utf8(column)
    return LOWER[data], offsets
