"""Source divergence against SQL, on whole tables and on small made-up ones."""

import duckdb
import numpy as np
import pytest

from fairvalue.llm.source_divergence import SOURCE_DIVERGENCE_SQL, document_sources, scaled_shares, source_divergence
from tests.conftest import assert_same, data_dir

SCHEMA = "lang string, source string, text string"


def compare(spark, rows, **settings):
    docs = spark.createDataFrame(rows, SCHEMA)
    con = duckdb.connect()
    con.register("documents", docs.toPandas())
    assert_same(source_divergence(docs.selectExpr("*", "1 AS term", "2 AS n", "3 AS shard"), **settings), con, SOURCE_DIVERGENCE_SQL)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_whole_tables(spark, folder):
    path = data_dir(folder)
    try:
        con = duckdb.connect()
        con.execute(f"CREATE VIEW documents AS SELECT * FROM '{path}/documents.parquet'")
    except duckdb.IOException:
        pytest.skip("no such folder")
    assert_same(document_sources(spark, path), con, SOURCE_DIVERGENCE_SQL)


@pytest.mark.parametrize("settings", [{}, {"shard_cells": 5, "source_block": 2}])
def test_shards_ties_and_odd_rows(spark, settings):
    texts = ["Ab ab É-é x1y", "ab\0cd 中文 ABBA", "é zz zz zz", None, "", "123", "word " * 20_000 + "end"]
    rows = [("en" if k % 3 else None, f"s{k % 7}" if k % 5 else None, texts[k * k % 7]) for k in range(400)]
    compare(spark, [*rows, ("fr", "a", "un deux"), ("fr", "b", None), ("", "", "ab")], **settings)


def test_no_documents(spark):
    assert source_divergence(spark.createDataFrame([], SCHEMA)).collect() == []


def test_shares_of_very_large_counts():
    counts, totals = [0, 5, 10**14 + 7, 3 * 10**15], [1, 7, 3 * 10**14, 3 * 10**15]
    assert scaled_shares(np.array(counts), np.array(totals)).tolist() == [1 + 10**9 * n // t for n, t in zip(counts, totals)]
