"""Byte-level byte-pair encoding through one table of the distinct words of all texts.

A split pattern cuts texts into words (with the space before them), which are encoded
apart. Each block of texts numbers its words by position and sends its distinct ones, packed,
to a shuffle, where every distinct word of the whole table is encoded once. The ids return to
the blocks by number and are put together by position. Decoding joins ids to the table of
token bytes, whose size the vocabulary fixes.

A null or empty text gives an empty list of ids; an empty or null list decodes to no bytes.
"""

from __future__ import annotations

import base64
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickertone.llm.exchange import carried, numbered
from tickertone.llm.repeats import packed, unpacked
from tickertone.llm.staging import text_bytes
from tickertone.llm.text import BYTE_VALUES, RangeHashes, utf8

#: How texts are cut: contractions, letters, digits and other signs, each with the space before it, and white space.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
WORDS = regex.compile(SPLIT)

#: Longer texts are cut word by word rather than into a list; this many characters.
LONG_TEXT = 4 << 20

#: Words whose ids are held as Python lists at once.
WORDS_AT_ONCE = 5_000

#: The distinct words of all blocks are dealt to shards by a hash; one more for so many bytes of text.
LEAST_SHARDS, SHARD_BYTES = 8, 32 << 20

#: How hard to compress what is shuffled.
LEVEL = 6

IDS = T.ArrayType(T.IntegerType())


@lru_cache(maxsize=4)
def ranks(definition: bytes) -> dict[bytes, int]:
    """The id of each token: lines of its bytes in base 64 and its rank."""
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, definition.splitlines())}


@lru_cache(maxsize=4)
def token_bytes(definition: bytes) -> pa.Array:
    """The bytes of each token by id."""
    ids = ranks(definition)
    table = [None] * (max(ids.values()) + 1)
    for token, number in ids.items():
        table[number] = token
    return pa.array(table, pa.binary())


def numbered_words(texts: pa.Array) -> tuple[pa.ListArray, list[str]]:
    """The words of each text as numbers, and the distinct words in the order of their numbers."""
    number: dict[str, int] = defaultdict(lambda: len(number))
    places = []
    for text in texts:
        text = text.as_py() or ""
        found = WORDS.findall(text) if len(text) < LONG_TEXT else (m[0] for m in WORDS.finditer(text))
        places.append(np.fromiter(map(number.__getitem__, found), np.int32))
    bounds = np.cumsum([0, *map(len, places)]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(bounds), pa.array(np.concatenate([np.zeros(0, np.int32), *places]))), list(number)


@lru_cache(maxsize=4)
def encoder(definition: bytes):
    """The library's encoder for a vocabulary file."""
    from tiktoken import Encoding

    return Encoding("words", pat_str=SPLIT, mergeable_ranks=ranks(definition), special_tokens={})


def encode_words(model, words: list[str]) -> pa.ListArray:
    """Ids of each word, taken as it is without another split."""
    parts = (words[first : first + WORDS_AT_ONCE] for first in range(0, len(words), WORDS_AT_ONCE))
    return pa.concat_arrays([id_lists([]), *(id_lists([model._encode_single_piece(word) for word in part]) for part in parts)])


def id_lists(found: list[list[int]]) -> pa.ListArray:
    bounds = np.cumsum([0, *map(len, found)]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(bounds), pa.array(np.fromiter((i for x in found for i in x), np.int32, bounds[-1])))


def by_position(found: pa.ListArray, places: pa.ListArray) -> pa.ListArray:
    """The ids of each text, given those of each word number and the numbers in each text."""
    taken = found.take(places.flatten())
    starts = places.offsets.to_numpy() - places.offsets[0].as_py()
    return pa.ListArray.from_arrays(pa.array(taken.offsets.to_numpy()[starts] - taken.offsets[0].as_py(), pa.int32()), taken.flatten())


def in_bytes(places: pa.ListArray, words: list[str]) -> tuple[dict[str, pa.ListArray], pa.Array]:
    """Numbers as four lists of bytes, small for frequent words, which compress to half of whole numbers; and the words in order."""
    flat = places.flatten().to_numpy()
    order = np.argsort(-np.bincount(flat, minlength=len(words)), kind="stable")
    rank = np.empty(len(order), np.uint32)
    rank[order] = np.arange(len(order))
    digits = rank[flat].view(np.uint8).reshape(-1, 4)
    return {f"byte{k}": pa.ListArray.from_arrays(places.offsets, pa.array(np.ascontiguousarray(digits[:, k]))) for k in range(4)}, pa.array(words, pa.string()).take(pa.array(order))


def from_bytes(block: pa.Table) -> pa.ListArray:
    """The numbers that ``in_bytes`` took apart."""
    parts = [block[f"byte{k}"].combine_chunks() for k in range(4)]
    flat = np.ascontiguousarray(np.stack([p.flatten().to_numpy() for p in parts], 1)).view(np.uint32).ravel()
    return pa.ListArray.from_arrays(parts[0].offsets, pa.array(flat.astype(np.int32)))


def for_shards(words: pa.Array, shards: int) -> list[bytes | None]:
    """Words with their numbers, packed for each shard; equal words go to the same one."""
    data, offsets = utf8(words)
    shard = (RangeHashes(BYTE_VALUES[data]).of(offsets[:-1], offsets[1:]) % np.uint64(shards)).astype(np.int64)
    parts = np.split(np.argsort(shard, kind="stable"), np.cumsum(np.bincount(shard, minlength=shards))[:-1])
    return [packed({"step": np.diff(p, prepend=0).astype(np.int32), "word": words.take(pa.array(p))}, LEVEL) if len(p) else None for p in parts]


def spelled(lists: pa.ListArray, table: pa.Array) -> pa.Array:
    """The bytes of each id list: those of its tokens, one after the other."""
    joined = table.take(lists.flatten()).cast(pa.large_binary())
    ends = np.cumsum(pc.fill_null(pc.list_value_length(lists), 0).to_numpy(zero_copy_only=False))
    _, offsets, data = joined.buffers()
    bounds = np.frombuffer(offsets, np.int64)[np.concatenate(([0], ends))] if len(joined) else np.zeros(len(lists) + 1, np.int64)
    return pa.Array.from_buffers(pa.large_binary(), len(lists), [None, pa.py_buffer(bounds.tobytes()), data or pa.py_buffer(b"")]).cast(pa.binary())


def encode(docs: DataFrame, vocabulary: str, text: str = "text", ids: str = "ids", decoded: str | None = None) -> DataFrame:
    """The columns of ``docs`` other than the text, with the token ids of each whole text.

    With a name ``decoded``, also the bytes that the ids decode to, in the same pass.

    ``vocabulary`` is a file of tokens in base 64 with their ranks, which are also their ids.
    ``docs`` must give its rows in the same order whenever a part of it is computed again, as
    tables read from files do: blocks are kept in the shuffle alone, since they are large.
    """
    with open(vocabulary, "rb") as f:
        shipped = docs.sparkSession.sparkContext.broadcast(f.read())
    rows, others = carried(docs, text, {ids, decoded})
    added = T.StructType([T.StructField("ids", IDS), *([T.StructField("decoded", T.BinaryType())] if decoded else [])])
    shards = LEAST_SHARDS + text_bytes(rows) // SHARD_BYTES

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for number, piece in numbered(batches):
            places, distinct = in_bytes(*numbered_words(piece["text"]))
            parts = [packed({"row": piece["row"], **places}, LEVEL), *for_shards(distinct, shards)]
            yield pa.RecordBatch.from_arrays([pa.array([number], pa.int64()), pa.array([parts], pa.list_(pa.binary()))], names=["block", "parts"])

    def encoded(asked: pa.Table) -> pa.Table:
        parts = [unpacked(p) for p in asked["sent"].to_pylist()]
        table = pa.concat_tables(p.select(["word"]) for p in parts)["word"].combine_chunks().dictionary_encode()
        found = encode_words(encoder(shipped.value), table.dictionary.to_pylist())
        ends = np.cumsum([len(p) for p in parts])
        answers = [packed({"step": p["step"], "ids": found.take(table.indices.slice(end - len(p), len(p)))}, LEVEL) for p, end in zip(parts, ends, strict=True)]
        return pa.table({"block": asked["block"], "answer": pa.array(answers, pa.binary())})

    def put_together(block: pa.Table, found: pa.Table) -> pa.Table:
        rows = unpacked(block["parts"][0][0].as_py())
        lists = [unpacked(p) for p in found["answer"].to_pylist()]
        number = np.concatenate([np.zeros(0, np.int64), *(np.cumsum(p["step"].to_numpy()) for p in lists)])
        ids = pa.concat_arrays([pa.array([], pa.list_(pa.int32())), *(p["ids"].combine_chunks() for p in lists)]).take(pa.array(np.argsort(number)))
        found = by_position(ids, from_bytes(rows))
        return pa.table({"row": rows["row"], "ids": found, **({"decoded": spelled(found, token_bytes(shipped.value))} if decoded else {})})

    blocks = rows.mapInArrow(split, "block long, parts array<binary>").repartition("block")
    # Both uses read the same columns, and an outer explode adds no filter, so that Spark shuffles the blocks once and reuses them.
    asked = blocks.select("block", F.posexplode_outer("parts").alias("shard", "sent")).where("shard > 0 AND sent IS NOT NULL")
    answers = asked.groupBy("shard").applyInArrow(encoded, "block long, answer binary")
    found = blocks.select(F.col("block").alias("block"), "parts").groupBy("block").cogroup(answers.groupBy("block"))
    found = found.applyInArrow(put_together, T.StructType([rows.schema["row"], *added]))
    return found.select(*(F.col("row").getField(c).alias(c) for c in others), *(F.col(f.name).alias(name) for f, name in zip(added, (ids, decoded))))


def decode(docs: DataFrame, vocabulary: str, ids: str = "ids", decoded: str = "decoded") -> DataFrame:
    """Add the bytes of each id list: those of its tokens, one after the other."""
    with open(vocabulary, "rb") as f:
        shipped = docs.sparkSession.sparkContext.broadcast(f.read())
    kept = [f for f in docs.schema if f.name != decoded]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([*batch.columns, spelled(batch.column(ids), token_bytes(shipped.value))], names=[*batch.schema.names, decoded])

    return docs.select(*(f"`{f.name}`" for f in kept)).mapInArrow(run, T.StructType([*kept, T.StructField(decoded, T.BinaryType())]))
