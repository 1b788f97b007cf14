import os

import pytest
from pyspark.sql import functions as F

pipeline = pytest.importorskip("corpus_pipeline")


def test_all_stages_on_the_documents(spark):
    root = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    docs = spark.read.parquet(f"{root}/documents.parquet")
    odd = docs.limit(3).select("doc_id", F.lit(None).cast("string").alias("text"), "lang", "source", "n_chars")
    docs = docs.union(odd).union(docs.limit(2)).withColumns({"token": F.lit("x"), "language": F.lit("y")})
    for name, stage in pipeline.STAGES[:-1]:
        kept = stage(spark, docs, root)
        assert kept.columns == docs.columns
        docs = spark.createDataFrame(kept.toArrow())
        assert docs.count() > 100, name
    assert docs.count() == docs.select("doc_id").distinct().count()
    packed = pipeline.STAGES[-1][1](spark, docs, root)
    assert packed.select("doc_id").distinct().count() == docs.count()


def test_one_of_near_duplicates_stays_whatever_the_ids(spark):
    base = " ".join(f"word{i}" for i in range(80))
    rows = [(1, base), (2, base + " more"), (2, "a text of its own under a known id"), (None, "a text without an id of its own"),
            (None, base + " end"), (None, "another text that no one else has")]
    kept = pipeline.keep_one_of_near_duplicates(spark, spark.createDataFrame(rows, "doc_id long, text string"), "")
    assert {tuple(r) for r in kept.collect()} == {rows[k] for k in (0, 2, 3, 5)} and kept.count() == 4


def test_all_documents_stay_if_none_is_labelled(spark):
    docs = spark.createDataFrame([(1, "some words", None), (2, None, None)], "doc_id long, text string, lang string")
    assert pipeline.keep_known_languages(spark, docs, "").count() == 2
