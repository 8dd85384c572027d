"""Tokens of two tokenizers brought into line, and how firmly their ids belong together.

A byte-level vocabulary (A) and a sentence-piece model (B) cut the same bytes in
different places. All tokens of a run of texts, sorted by their start, fall into groups: a
new one begins where a token starts no earlier than all before it have ended. Tokens of A
and B whose byte ranges overlap form pairs; those that also end together are links.

How often two ids are linked in the whole table tells a firm pair from an accident. Each
block of texts asks once for each distinct pair in it.

Texts that are null, empty, or not given back byte for byte by both tokenizers have no tokens.
"""

from __future__ import annotations

import base64
import hashlib
import json
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickertone.llm.byte_bpe import by_position, encode_words, encoder, id_lists, numbered_words, token_bytes
from tickertone.llm.exchange import answered, carried, in_numbers
from tickertone.llm.text import pieces, sums, utf8

#: Texts tokenized at once hold about this many bytes.
AT_ONCE = 1 << 20

COUNTS = ("n_a", "n_b", "n_groups")
ADDED = T.StructType([*(T.StructField(c, T.LongType()) for c in (*COUNTS, "n_links", "n_best", "count_sum")), T.StructField("groups", T.StringType())])


class Tokens(NamedTuple):
    """Ids of a run of texts, where each text's begin, and the byte range of each token; texts stand end to end."""

    ids: np.ndarray
    bounds: np.ndarray
    starts: np.ndarray
    ends: np.ndarray


def byte_level_ranks(path: str) -> bytes:
    """Tokens and ranks of a byte-level tokenizer file, whose letters stand for bytes; special tokens are left out."""
    with open(path, encoding="utf-8") as f:
        found = json.load(f)
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    letters = {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in plain)}
    special = {t["content"] for t in found["added_tokens"]}
    tokens = ((bytes(map(letters.__getitem__, token)), rank) for token, rank in found["model"]["vocab"].items() if token not in special)
    return b"\n".join(b"%s %d" % (base64.b64encode(token), rank) for token, rank in tokens)


@lru_cache(maxsize=2)
def _pieces_model(definition: bytes):
    """A sentence-piece model and the bytes of each of its pieces."""
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_proto=definition)
    as_bytes = lambda i, piece: bytes([int(piece[3:5], 16)]) if model.is_byte(i) else piece.replace("▁", " ").encode()
    return model, pa.array([as_bytes(i, model.id_to_piece(i)) for i in range(model.get_piece_size())], pa.binary())


def located(ids: pa.ListArray, table: pa.Array) -> tuple[Tokens, np.ndarray]:
    """The byte range of each token when all stand end to end, and those bytes."""
    flat, bounds = ids.flatten(), ids.offsets.to_numpy() - ids.offsets[0].as_py()
    data, offsets = utf8_of(table.take(flat))
    return Tokens(flat.to_numpy(), bounds, offsets[:-1], offsets[1:]), data


def utf8_of(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a binary column, end to end, and the offset of each value."""
    values = values.cast(pa.large_binary())
    if not len(values):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    offsets = np.frombuffer(values.buffers()[1], np.int64)[: len(values) + 1]
    return np.frombuffer(values.buffers()[2], np.uint8)[: offsets[-1]], offsets


def gives_back(tokens: Tokens, data: np.ndarray, source: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Which texts the tokens' bytes spell out exactly."""
    at = np.append(tokens.starts, len(data))[tokens.bounds]
    if np.array_equal(at, offsets) and np.array_equal(data, source):
        return np.ones(len(offsets) - 1, bool)
    return np.array([np.array_equal(data[a:b], source[c:d]) for a, b, c, d in zip(at[:-1], at[1:], offsets[:-1], offsets[1:], strict=True)], bool)


def coalesced(a: Tokens, b: Tokens) -> np.ndarray:
    """The group of each token, those of A before those of B: overlapping byte ranges grow together."""
    starts, ends = np.concatenate((a.starts, b.starts)), np.concatenate((a.ends, b.ends))
    order = np.lexsort((ends, starts))
    reached = np.maximum.accumulate(ends[order])
    new = np.ones(len(order), bool)
    new[1:] = starts[order][1:] >= reached[:-1]
    group = np.empty(len(order), np.int64)
    group[order] = np.cumsum(new) - 1
    return group


def overlapping(a: Tokens, b: Tokens) -> tuple[np.ndarray, np.ndarray]:
    """All pairs of a token of A and one of B, by position, whose byte ranges overlap."""
    first, last = np.searchsorted(b.ends, a.starts, "right"), np.searchsorted(b.starts, a.ends, "left")
    many = last - first
    left = np.repeat(np.arange(len(many)), many)
    return left, np.arange(len(left)) - np.repeat(np.cumsum(many) - many - first, many)


@lru_cache(maxsize=1)
def _labels(size: int) -> pa.Array:
    """Every id as text, followed by each of the four signs that can stand after it."""
    return pa.array([f"{i}{sign}" for sign in (",", "|", ";", "") for i in range(size)], pa.string())


def written(a: Tokens, b: Tokens, group: np.ndarray, size: int) -> pa.Array:
    """The groups of each text as ``a1,a2|b1;a3|b2``: ids of A, then of B, with a semicolon between groups."""
    of_b = np.arange(len(group)) >= len(a.ids)
    order = np.argsort(group * 2 + of_b, kind="stable")
    group, of_b = group[order], of_b[order]
    bounds = a.bounds + b.bounds
    sign = np.zeros(len(order), np.int64)
    sign[:-1] = np.where(group[1:] != group[:-1], 2, of_b[1:] != of_b[:-1])
    sign[bounds[1:][np.diff(bounds) > 0] - 1] = 3
    data, offsets = utf8_of(_labels(size).take(pa.array(np.concatenate((a.ids, b.ids))[order] + sign * size)).cast(pa.binary()))
    return pa.Array.from_buffers(pa.large_string(), len(bounds) - 1, [None, pa.py_buffer(offsets[bounds].tobytes()), pa.py_buffer(data.tobytes())])


def align(docs: DataFrame, byte_vocabulary: str, piece_model: str, text: str = "text", digests: bool = False) -> DataFrame:
    """The columns of ``docs`` other than the text, with the groups and links of each whole text.

    Adds n_a, n_b, n_groups, n_links; n_best, the links whose pair is as frequent as any of
    the same id of B; count_sum, over the links how often their pair is linked in all texts;
    and ``groups``, written as ``a1,a2|b1;a3|b2,b3``, or with ``digests`` the SHA-256 of that,
    which takes far fewer bytes. A text without tokens has zeros and an empty ``groups``.
    Both tokenizers see a space before the text, and names of special tokens are ordinary text.
    """
    context = docs.sparkSession.sparkContext
    bytes_a = context.broadcast(byte_level_ranks(byte_vocabulary))
    with open(piece_model, "rb") as f:
        bytes_b = context.broadcast(f.read())
    rows, others = carried(docs, text, set(ADDED.names))

    def tokenized(texts: pa.Array) -> tuple[Tokens, Tokens]:
        texts = pc.fill_null(texts, "")
        spaced = pc.binary_join_element_wise("", texts, " ")
        places, words = numbered_words(spaced)
        ids_a = by_position(encode_words(encoder(bytes_a.value), words), places)
        model, pieces_b = _pieces_model(bytes_b.value)
        ids_b = id_lists(model.encode(texts.to_pylist(), num_threads=1))
        (a, data_a), (b, data_b) = located(ids_a, token_bytes(bytes_a.value)), located(ids_b, pieces_b)
        good = gives_back(a, data_a, *utf8(spaced)) & gives_back(b, data_b, *utf8(spaced)) & (pc.binary_length(texts).to_numpy() > 0)
        if good.all():
            return a, b
        kept = pa.array(np.where(good, np.arange(len(good)), len(good)))
        none = pa.array([[]], pa.list_(pa.int32()))
        some = lambda ids: pa.concat_arrays([ids, none]).take(kept)
        return located(some(ids_a), token_bytes(bytes_a.value))[0], located(some(ids_b), pieces_b)[0]

    def work(block: pa.RecordBatch) -> tuple[dict, dict]:
        found, linked = [], [np.zeros(0, np.int64)]
        size = max(len(token_bytes(bytes_a.value)), len(_pieces_model(bytes_b.value)[1]))
        for piece in pieces(iter([block]), limit=AT_ONCE):
            a, b = tokenized(piece["text"])
            group = coalesced(a, b)
            left, right = overlapping(a, b)
            together = a.ends[left] == b.ends[right]
            left, right = left[together], right[together]
            linked.append(a.ids[left].astype(np.int64) << 32 | b.ids[right])
            new = np.diff(group[: len(a.ids)], prepend=-1)
            groups = written(a, b, group, size)
            if digests:
                groups = pa.array([g and hashlib.sha256(g.encode()).hexdigest() for g in groups.to_pylist()], pa.string())
            found.append(pa.table({
                "n_a": np.diff(a.bounds).astype(np.int64), "n_b": np.diff(b.bounds).astype(np.int64), "n_groups": sums(new, a.bounds),
                "n_links": np.diff(np.searchsorted(left, a.bounds)).astype(np.int64), "groups": groups.cast(pa.large_string()),
            }))
        pair, number, times = np.unique(np.concatenate(linked), return_inverse=True, return_counts=True)
        found = pa.concat_tables(found) if found else pa.table({c: [] for c in ("n_links",)})
        bounds = np.concatenate(([0], np.cumsum(found["n_links"].to_numpy()))).astype(np.int32)
        links = pa.ListArray.from_arrays(pa.array(bounds), pa.array(number.astype(np.int32)))
        return {"row": block["row"], "links": links, **{c: found[c] for c in found.column_names}}, {"pairs": pa.array(pair), "times": pa.array(times)}

    def rated(block: pa.Table, answers: pa.Table) -> pa.Table:
        links = block["links"].combine_chunks()
        number, bounds = links.flatten().to_numpy(), links.offsets.to_numpy() - links.offsets[0].as_py()
        count, best = answers["count"].to_numpy(), answers["best"].to_numpy().astype(np.int64)
        added = {"n_best": pa.array(sums(best[number], bounds), pa.int64()), "count_sum": pa.array(sums(count[number], bounds), pa.int64()), "groups": block["groups"].cast(pa.string())}
        return pa.table({"row": block["row"], **{c: added[c] if c in added else block[c] for c in ADDED.names}})

    blocks = in_numbers(rows, work, "pairs array<long>, times array<long>")
    asked = blocks.select("block", F.posexplode(F.arrays_zip("pairs", "times")).alias("number", "pair")).select("block", "number", "pair.pairs", "pair.times")
    totals = asked.groupBy("pairs").agg(F.sum("times").alias("count"))
    same_b = Window.partitionBy(F.col("pairs").bitwiseAND(F.lit((1 << 32) - 1)))
    totals = totals.withColumn("best", (F.col("count") == F.max("count").over(same_b)).cast("int"))
    answers = asked.join(totals, "pairs").select("block", "number", "count", "best")
    found = answered(blocks, answers, rated, T.StructType([rows.schema["row"], *ADDED]))
    return found.select(*(F.col("row").getField(c).alias(c) for c in others), *ADDED.names)
