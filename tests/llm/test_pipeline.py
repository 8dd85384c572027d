"""The whole corpus pipeline on made-up documents."""

import corpus_pipeline
from pyspark.sql import functions as F


def test_each_stage_takes_effect_and_leaves_clean_documents(spark, tmp_path):
    import numpy as np

    rng = np.random.default_rng(3)  # all texts are invented
    prose = lambda n: " ".join(f"{a}{b}" for a, b in zip(rng.choice(list("klmnprst"), n), rng.integers(100, 999, n), strict=True))
    item, passage, copied = prose(30), prose(60), prose(80)
    clean = [prose(70) for _ in range(60)]
    toxic = [f"{prose(20)} you idiot {prose(20)} scum" for _ in range(40)]
    texts = [*clean, *toxic, copied, copied, copied + " extra", f"{prose(50)} {passage}", f"{prose(50)} {passage}", f"{prose(90)} {item} {prose(5)}", item, None, ""]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumns({"n_chars": F.length("text").cast("long"), "score": F.lit("a"), "items": F.lit(1), "block": F.lit(2)})
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(i, 1, int(60 <= i < 100)) for i in range(100)], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")

    found = {r.doc_id: r for r in corpus_pipeline.run(spark, str(tmp_path)).collect()}
    assert set(found) == {*range(60), 100, 103, 104, 105, 107, 108}
    assert all(found[i].text == texts[i] for i in [*range(60), 100, 103, 107, 108])
    assert passage not in found[104].text and texts[104].startswith(found[104].text)
    assert item not in found[105].text and found[105].n_chars == len(found[105].text)
    assert all((r.score, r["items"], r.block) == ("a", 1, 2) and len(r.ids) > 0 for i, r in found.items() if i < 107)
    assert list(found[0].asDict()) == [*docs.columns, "ids", "decoded"]

    none = docs.limit(0)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, none, str(tmp_path)).count() == 0
