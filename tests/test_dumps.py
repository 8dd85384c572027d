"""Loading raw dumps and downloaded lists; all lines and cells are made up for the tests."""

import json

from tickertone.sources import dumps


def test_readable_lines_are_typed_and_others_set_aside(spark, tmp_path):
    rows = [
        {"archived": False, "author": "a", "body": "tab\t line\nbreak 🙂   \"q\"", "score": -3, "created_utc": "1706745600.0", "subreddit": " stocks", "year": 2024, "month": 2},
        {"body": "", "score": 2**40},
        {"body": "x", "year": 2024, "unknown": [1, {"a": 2}]},
    ]
    good = [json.dumps(r, ensure_ascii=False) for r in rows]
    bad = [good[0][:-1], '{"score": "many", "body": "x"}', "not json", '[{"body": "x"}]', "{", '  {"body": "cut', "null"]
    (tmp_path / "dump.jsonl").write_bytes("\n".join([*good, good[2], "", "  ", *bad]).encode())
    loaded = dumps.load_json_dump(spark, str(tmp_path / "dump.jsonl"), str(tmp_path / "out"))
    names = loaded.columns
    expected = [tuple(r.get(c) for c in names) for r in [*rows, rows[2]]]
    assert sorted(map(tuple, loaded.collect()), key=str) == sorted(expected, key=str)
    assert sorted(r.line for r in dumps.unreadable_lines(spark, str(tmp_path / "out")).collect()) == sorted(bad)
    assert (tmp_path / "out" / "readable=true" / "year=2024" / "month=2").is_dir()


def test_an_empty_dump_gives_an_empty_table(spark, tmp_path):
    (tmp_path / "dump.jsonl").write_text("")
    assert dumps.load_json_dump(spark, str(tmp_path / "dump.jsonl"), str(tmp_path / "out")).count() == 0
    assert dumps.unreadable_lines(spark, str(tmp_path / "out")).count() == 0


def test_entries_come_from_the_named_or_first_column(spark, tmp_path):
    texts = {
        "lower": 'name,symbol,Symbol\n"A, Inc",aa ,x\n"line\nbreak",NA,y\n,,z\n',
        "upper": "SYMBOL,Symbol\nx,b\tb\ny, cc\n",
        "first": "Ticker,symbols\ndd,1\nN/A,2\n\"say \"\"hi\"\"\",3\n",
        "tone": "Word,Negative,Positive\nloss,2009,0\n Gain,0,2009\nGAIN,0,0\nwas,-2020,0\nboth,1,1\n,0,5\n",
    }
    for name, text in texts.items():
        (tmp_path / f"{name}.csv").write_text(text)
    symbols = lambda name: [r.symbol for r in dumps.read_symbol_file(spark, str(tmp_path / f"{name}.csv")).collect()]
    assert symbols("lower") == ["aa ", "NA", None]
    assert symbols("upper") == ["b\tb", " cc"]
    assert symbols("first") == ["dd", "N/A", 'say "hi"']
    found = dumps.load_lists(spark, {"one": str(tmp_path / "lower.csv"), "two": str(tmp_path / "first.csv")}, str(tmp_path / "tone.csv"))
    assert sorted(map(tuple, found.collect())) == sorted([
        ("one", "AA"), ("one", "NA"), ("two", "DD"), ("two", "N/A"), ("two", 'SAY "HI"'),
        ("positive", " GAIN"), ("positive", "BOTH"), ("negative", "LOSS"), ("negative", "BOTH"),
    ])
