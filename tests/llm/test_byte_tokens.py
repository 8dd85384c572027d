"""Byte-level encoding and the alignment of two tokenizers, against the tokenizers themselves."""

import base64
import os
import re
from collections import Counter, defaultdict

import pytest
import sentencepiece
import tiktoken
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tickertone.llm import alignment, byte_bpe, queries

FOLDER = os.environ["TOKENIZER_DIR"]
RANKS = os.path.join(FOLDER, queries.BYTE_RANKS_FILE)
LETTERS = os.path.join(FOLDER, queries.BYTE_TOKENIZER_FILE)
PIECES = os.path.join(FOLDER, queries.PIECE_MODEL_FILE)

#: Made-up texts with names of special tokens, contractions, runs of white space and rare letters.
SIGNS = ["a<|endoftext|>b <s>x</s>", "don't I'LL  \n\n\t go ", "日本語 текст 🙂🙂 ▁x", "\u0000 \u001c\u0085  1٣²", "don't I'LL  \n\n\t go "]


def own_encoding(path):
    with open(path, "rb") as f:
        found = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, f)}
    return tiktoken.Encoding("test", pat_str=byte_bpe.SPLIT, mergeable_ranks=found, special_tokens={})


@pytest.fixture(scope="module")
def real(spark, sf0001, table):
    return spark.read.parquet(f"{sf0001}/documents.parquet").select("doc_id", "text", F.lit("x").alias("source")).unionByName(table(SIGNS, first=-10))


def test_ids_equal_the_librarys_and_decode_to_the_text(real, odd_rows):
    own = own_encoding(RANKS)
    for docs in (real, odd_rows):
        found = byte_bpe.decode(byte_bpe.encode(docs, RANKS), RANKS)
        assert found.columns == ["doc_id", "source", "ids", "decoded"]
        texts = {r.doc_id: r.text or "" for r in docs.collect()}
        rows = found.collect()
        assert len(rows) == len(texts)
        assert sorted(rows) == sorted(byte_bpe.encode(docs, RANKS, decoded="decoded").collect())
        for row in rows:
            assert row.ids == own.encode_ordinary(texts[row.doc_id])
            assert bytes(row.decoded) == texts[row.doc_id].encode()


def test_very_long_white_space_and_words_are_encoded_whole(table):
    texts = [" " * 3_000_000 + "a", "\n" * 5_000_000]
    rows = byte_bpe.decode(byte_bpe.encode(table(texts), RANKS), RANKS).orderBy("doc_id").collect()
    assert [bytes(r.decoded) for r in rows] == [t.encode() for t in texts]


def test_repeated_and_null_keys_and_clashing_names(spark):
    rows = [(1, "a b", "x"), (1, "a b", "y"), (None, "c", "z")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, block string").withColumn("row", F.lit(1)).withColumn("ids", F.lit("old"))
    found = byte_bpe.encode(docs, RANKS)
    assert found.columns == ["doc_id", "block", "row", "ids"]
    own = own_encoding(RANKS)
    assert sorted((r.block, r.ids) for r in found.collect()) == [("x", own.encode_ordinary("a b")), ("y", own.encode_ordinary("a b")), ("z", own.encode_ordinary("c"))]
    aligned = alignment.align(docs, LETTERS, PIECES)
    assert sorted((r.block, r.n_a) for r in aligned.collect()) == [("x", 2), ("y", 2), ("z", 1)]


def test_empty_tables_and_lists(spark, table):
    assert byte_bpe.encode(table([]), RANKS).count() == 0
    assert alignment.align(table([]), LETTERS, PIECES).count() == 0
    lists = spark.createDataFrame([(1, None), (2, []), (3, [64])], "doc_id int, ids array<int>")
    assert [bytes(r.decoded) for r in byte_bpe.decode(lists, RANKS).orderBy("doc_id").collect()] == [b"", b"", own_encoding(RANKS).decode_bytes([64])]


def aligned_by_hand(texts):
    """Groups, links and link counts of each text, from the tokenizers' own output."""
    letters, model = Tokenizer.from_file(LETTERS), sentencepiece.SentencePieceProcessor(model_file=PIECES)
    letters.encode_special_tokens = True
    ranks = own_encoding(os.path.join(FOLDER, "byte_bpe_50k.tiktoken"))
    piece = lambda p: bytes([int(p[3:5], 16)]) if re.fullmatch("<0x..>", p) else p.replace("▁", " ").encode()
    found, count = {}, Counter()
    for key, text in texts.items():
        a, b = letters.encode(f" {text}", add_special_tokens=False).ids, model.encode(text)
        sides = [[ranks.decode_single_token_bytes(i) for i in a], [piece(model.id_to_piece(i)) for i in b]]
        if not text or any(b"".join(side) != f" {text}".encode() for side in sides):
            found[key] = (0, 0, 0, [], "")
            continue
        ends = [[sum(map(len, side[: i + 1])) for i in range(len(side))] for side in sides]
        groups, links, before = [], [], 0
        for end in sorted(set(ends[0]) & set(ends[1])):
            inside = [[k for k, e in enumerate(side) if before < e <= end] for side in ends]
            groups.append(",".join(str(a[k]) for k in inside[0]) + "|" + ",".join(str(b[k]) for k in inside[1]))
            links += [(a[i], b[j]) for i in inside[0] for j in inside[1] if ends[0][i] == ends[1][j]]
            before = end
        count.update(links)
        found[key] = (len(a), len(b), len(groups), links, ";".join(groups))
    most = defaultdict(int)
    for (_, b), n in count.items():
        most[b] = max(most[b], n)
    return {key: (*r[:3], len(r[3]), sum(count[p] == most[p[1]] for p in r[3]), sum(count[p] for p in r[3]), r[4]) for key, r in found.items()}


def test_groups_and_link_counts_equal_brute_force(real, odd_rows):
    short = real.where("length(text) < 400").unionByName(odd_rows.where("text IS NULL OR length(text) < 400").withColumn("doc_id", F.col("doc_id") - 1000))
    expected = aligned_by_hand({r.doc_id: r.text or "" for r in short.collect()})
    found = alignment.align(short, LETTERS, PIECES).drop("source").collect()
    assert {r[0]: tuple(r[1:]) for r in found} == expected
    assert len(found) == len(expected) and any(r[0] == 0 for r in expected.values())


def test_digests_stand_for_the_groups(table):
    docs = table([*SIGNS, None, ""])
    groups = alignment.align(docs, LETTERS, PIECES).select("doc_id", F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256)))
    digests = alignment.align(docs, LETTERS, PIECES, digests=True).select("doc_id", "groups")
    assert sorted(groups.collect()) == sorted(digests.collect())


def test_long_text_without_spaces_is_aligned(table):
    row = alignment.align(table(["x" * 300_000]), LETTERS, PIECES).first()
    assert row.n_a > 0 and row.n_b > 0 and row.n_links == row.n_groups
