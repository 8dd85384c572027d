"""Repeated passages against a search through all windows."""

import re

import numpy as np
import pytest

from tests.llm.conftest import ODD_TEXTS
from tickertone.llm import fm_index, repeats, suffix_array


@pytest.mark.parametrize("limit", [10, 1 << 30])
def test_suffix_array_is_in_order(limit):
    rng = np.random.default_rng(4)
    for letters, n in ((2, 300), (4, 2000), (60, 500), (1, 40)):
        text = np.concatenate((rng.integers(1, letters + 1, n), [0])).astype(np.uint16)
        found = suffix_array.suffix_array(text, 60, limit)
        assert sorted(found) == list(range(n + 1))
        heads = [text[i : i + 60].tolist() for i in found]
        assert heads == sorted(heads)


@pytest.mark.parametrize("kind", [np.uint8, np.uint16])
def test_suffixes_are_sorted_only_where_wanted_ones_depend_on_them(kind):
    rng = np.random.default_rng(5)
    for letters, n in ((2, 3000), (4, 3000), (60, 3000), (1, 200)):
        text = np.concatenate((rng.integers(1, letters + 1, n), [0])).astype(kind)
        text[n // 2 : n // 2 + 100] = text[:100]
        wanted = np.arange(n + 1) % 70 < 20
        found = suffix_array.suffix_array(text, 60, wanted=wanted)
        assert len(set(found)) == len(found) < (n / 2 if letters > 1 else n + 2)
        found = found[wanted[found]]
        assert sorted(found) == np.flatnonzero(wanted).tolist()
        heads = [text[i : i + 60].tolist() for i in found]
        assert heads == sorted(heads)


def test_windows_cover_symbols_as_marked_one_by_one():
    rng = np.random.default_rng(6)
    values = rng.integers(0, 99, 400).astype(np.uint64)
    assert repeats.sliding_minimum(values, 35).tolist() == [values[i : i + 35].min() for i in range(366)]
    first = np.arange(0, 300, 30)
    last, nothing = first + rng.integers(0, 30, 10), np.zeros(10, np.int64)
    again = rng.integers(0, 1 << 35, 10) & rng.integers(0, 1 << 35, 10)
    again[[2, 5]] = (1 << 35) - 1, 0
    expected = np.zeros(400, bool)
    for a, b, bits in zip(first.tolist(), last.tolist(), again.tolist(), strict=True):
        for j in range(b - a + 1):
            if bits >> j & 1:
                expected[a + j : a + j + 50] = True
    found = repeats.covered(repeats.Stretches(first, last, nothing, nothing, nothing, nothing), again, 400, 50)
    assert found.tolist() == expected.tolist()


def made_texts():
    """Invented texts with shared passages of many lengths, inner repeats and near copies."""
    rng = np.random.default_rng(8)
    letters = lambda n: "".join(rng.choice(list("abcde éß"), n))
    shared = [letters(n) for n in (30, 49, 50, 51, 80, 200, 400)]
    texts = [letters(rng.integers(0, 60)) + shared[rng.integers(0, 7)] + letters(rng.integers(0, 60)) + shared[rng.integers(0, 7)][rng.integers(0, 20) :] for _ in range(80)]
    return [*ODD_TEXTS[:8], *texts, "ab" * 200, "ab" * 100, "x" * 300, texts[0], texts[1] * 3]


@pytest.fixture(params=[repeats.MOST_STRETCHES, 3])
def crowding(request, monkeypatch):
    """With the usual limits, and with so low ones that many anchors are crowded and shards are indexed in parts."""
    monkeypatch.setattr(repeats, "MOST_STRETCHES", request.param)
    if request.param == 3:
        monkeypatch.setattr(repeats, "INDEX_BYTES", 500)


def test_a_common_line_is_not_indexed_in_one_place(table, monkeypatch):
    rng = np.random.default_rng(3)  # invented letters around one line that all texts have
    letters = lambda n: "".join(rng.choice(list("abcdefgh"), n))
    texts = [f"{letters(60)} A line in every text, with somewhat more than fifty letters. {letters(60)}" for _ in range(400)]
    monkeypatch.setattr(repeats, "MOST_STRETCHES", 20)
    monkeypatch.setattr(repeats, "INDEX_BYTES", 2_000)

    def index(stretch, doc, place):
        assert len(stretch) <= 100, len(stretch)
        return suffix_array.earlier_windows(stretch, doc, place)

    kind = repeats.Kind(repeats.as_bytes, 50, 16, inside=False)
    found = repeats.cut_repeats(table(texts), kind, index, suffix_array._finish, suffix_array.ADDED).collect()
    seen, expected = set(), {}
    for i, text in enumerate(texts):
        windows = [text[s : s + 50] for s in range(len(text) - 49)]
        expected[i] = len({at for s, w in enumerate(windows) if w in seen for at in range(s, s + 50)})
        seen |= set(windows)
    assert {r.doc_id: r.n_removed for r in found} == expected and any(expected.values())


@pytest.mark.usefixtures("crowding")
def test_bytes_are_cut_as_by_comparing_all_windows(spark, table):
    texts = made_texts()
    first, expected = {}, {}
    for i, text in enumerate(texts):
        raw = (text or "").encode()
        starts = [s for s in range(len(raw) - 49) if first.get(raw[s : s + 50], i) < i]
        for s in range(len(raw) - 49):
            first.setdefault(raw[s : s + 50], i)
        gone = {at for s in starts for at in range(s, s + 50)}
        expected[i] = (len(raw), len(gone), sum(at - 1 not in gone for at in gone), bytes(c for at, c in enumerate(raw) if at not in gone))
    found = suffix_array.remove_repeated_bytes(table(texts)).collect()
    assert {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in found} == expected
    assert len(found) == len(texts)
    assert suffix_array.remove_repeated_bytes(table([])).count() == 0


def test_backward_search_finds_every_place():
    rng = np.random.default_rng(6)
    text = np.concatenate((rng.integers(1, 9, 3000), [0]))
    index = fm_index.Index(text, fm_index.sorted_suffixes(text, 8))
    ends = rng.integers(3, 3000, 200)
    low, high = index.search(text, ends, 3)
    windows = [tuple(text[i : i + 3]) for i in range(2998)]
    assert (high - low).tolist() == [windows.count(tuple(text[e - 3 : e])) for e in ends]


@pytest.mark.usefixtures("crowding")
def test_words_are_cut_as_by_comparing_all_windows(spark, table):
    rng = np.random.default_rng(9)  # invented words with shared passages
    words = lambda n: [f"w{i}" for i in rng.integers(0, 40, n)]
    shared = [words(n) for n in (15, 19, 20, 21, 40, 90)]
    texts = [" ".join(words(rng.integers(0, 30)) + shared[rng.integers(0, 6)] + words(rng.integers(0, 9)) + shared[rng.integers(0, 6)][rng.integers(0, 8) :]) for _ in range(90)]
    texts = [*ODD_TEXTS[:8], *texts, "a b " * 60, "a b\n" * 30, "long " * 3000, texts[0], texts[1] + " x " + texts[1], " " + texts[2] + "\n"]
    seen, expected = set(), {}
    for i, text in enumerate(texts):
        found, gone = re.findall(r"[^\x20\x09-\x0D]+", text or ""), set()
        for s in range(len(found) - 19):
            window = tuple(found[s : s + 20])
            if window in seen:
                gone |= set(range(s, s + 20))
            seen.add(window)
        expected[i] = (len(found), len(gone), " ".join(w for at, w in enumerate(found) if at not in gone))
    found = fm_index.remove_repeated_words(table(texts)).collect()
    assert {r.doc_id: (r.n_words, r.n_removed, r.kept) for r in found} == expected
