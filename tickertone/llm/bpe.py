"""Byte-pair encoding and decoding of whole texts through a table of distinct words.

Words repeat, so a block of documents is split into words once, each distinct word
of the block is encoded once, and the ids are joined back by word position. No text
and no token is shuffled. Decoding joins ids to the vocabulary's pieces, a table
whose size the tokenizer fixes. Extra columns pass through unchanged; a null or
blank text gives an empty list of ids and decodes to an empty text.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from tickertone.llm.text import pieces

#: Texts decoded at once.
TEXTS_AT_ONCE = 500

#: Distinct words handed to the tokenizer at once, and bytes of text that share one word table.
WORDS_AT_ONCE = 5_000
BLOCK_BYTES = 8 << 20

Batches = Iterator[pa.RecordBatch]


@lru_cache(maxsize=2)
def _tokenizer(definition: str):
    from tokenizers import Tokenizer

    # Spark already gives every core a task; threads of the tokenizer would only compete with them.
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    found = Tokenizer.from_str(definition)
    found.no_truncation()
    found.no_padding()
    return found


@lru_cache(maxsize=2)
def _pieces(definition: str) -> pa.Array:
    """The vocabulary's pieces by id."""
    vocabulary = _tokenizer(definition).get_vocab(with_added_tokens=True)
    table = np.full(max(vocabulary.values()) + 1, None, dtype=object)
    for piece, number in vocabulary.items():
        table[number] = piece
    return pa.array(table, pa.string())


def _shipped(docs: DataFrame, path: str):
    """The tokenizer's definition, a file of a few MB, for every task."""
    with open(path, encoding="utf-8") as f:
        return docs.sparkSession.sparkContext.broadcast(f.read())


def _encode_words(definition: str, distinct: pa.Array) -> pa.ListArray:
    """Ids of each distinct word."""
    tokenizer, ids, lengths = _tokenizer(definition), [], []
    for first in range(0, len(distinct), WORDS_AT_ONCE):
        found = [e.ids for e in tokenizer.encode_batch_fast(distinct.slice(first, WORDS_AT_ONCE).to_pylist(), add_special_tokens=False)]
        lengths.append(np.fromiter(map(len, found), np.int32, len(found)))
        ids.append(np.fromiter((i for x in found for i in x), np.int32))
    offsets = np.concatenate([[0], *lengths]).cumsum().astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate(ids) if ids else np.zeros(0, np.int32)))


def _with(batch: pa.RecordBatch, name: str, values: pa.Array) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([*batch.columns, values], names=[*batch.schema.names, name])


def _encoder(shipped, text: str, ids: str) -> Callable[[Batches], Batches]:
    def run(batches: Batches) -> Batches:
        for batch in pieces(batches, text, BLOCK_BYTES):
            parts = pc.ascii_split_whitespace(pc.fill_null(batch.column(text), ""))
            table = parts.flatten().dictionary_encode()
            found = _encode_words(shipped.value, table.dictionary).take(table.indices)
            bounds = found.offsets.to_numpy()[parts.offsets.to_numpy() - parts.offsets[0].as_py()]
            yield _with(batch, ids, pa.ListArray.from_arrays(pa.array(bounds), found.values))

    return run


def _decoder(shipped, ids: str, decoded: str) -> Callable[[Batches], Batches]:
    def run(batches: Batches) -> Batches:
        for batch in (b.slice(first, TEXTS_AT_ONCE) for b in batches for first in range(0, len(b), TEXTS_AT_ONCE)):
            lists = batch.column(ids)
            found = _pieces(shipped.value).take(lists.flatten())
            bounds = np.concatenate(([0], pc.fill_null(pc.list_value_length(lists), 0).to_numpy(zero_copy_only=False).cumsum())).astype(np.int32)
            yield _with(batch, decoded, pc.binary_join(pa.ListArray.from_arrays(pa.array(bounds), found), " "))

    return run


def _adding(docs: DataFrame, run: Callable[[Batches], Batches], added: dict[str, T.DataType]) -> DataFrame:
    kept = [f for f in docs.schema if f.name not in added]
    return docs.select(*(f"`{f.name}`" for f in kept)).mapInArrow(run, T.StructType([*kept, *(T.StructField(*f) for f in added.items())]))


def encode(docs: DataFrame, tokenizer: str, text: str = "text", ids: str = "ids") -> DataFrame:
    """Add the token ids of each whole text, as the tokenizer in the file ``tokenizer`` gives them.

    Fits tokenizers that never join letters across ASCII white space, so that the ids
    of a text are those of its white-space separated parts, one after the other.
    """
    return _adding(docs, _encoder(_shipped(docs, tokenizer), text, ids), {ids: T.ArrayType(T.IntegerType())})


def decode(docs: DataFrame, tokenizer: str, ids: str = "ids", decoded: str = "decoded") -> DataFrame:
    """Add the text of each id list: its pieces, joined by a space as a tokenizer without a decoder joins them."""
    return _adding(docs, _decoder(_shipped(docs, tokenizer), ids, decoded), {decoded: T.StringType()})


def encode_and_decode(docs: DataFrame, tokenizer: str, text: str = "text", ids: str = "ids", decoded: str = "decoded") -> DataFrame:
    """Add both the token ids of each whole text and the text they decode to, in one pass of one Python worker."""
    shipped = _shipped(docs, tokenizer)
    encoder, decoder = _encoder(shipped, text, ids), _decoder(shipped, ids, decoded)
    return _adding(docs, lambda batches: decoder(encoder(batches)), {ids: T.ArrayType(T.IntegerType()), decoded: T.StringType()})
