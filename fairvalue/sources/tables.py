"""Typed scans of the raw workload tables.

Every table is one Parquet dataset ``<root>/<name>.parquet``. Scans pass an
explicit schema so that a missing column fails fast instead of being
inferred, and callers select columns early so that only those reach the
reader (Catalyst prunes the ``ReadSchema`` and pushes filters into it).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

SCHEMAS: dict[str, T.StructType] = {
    "statement_lines": T.StructType([
        T.StructField("ticker", T.StringType()),
        T.StructField("statement", T.StringType()),
        T.StructField("item", T.StringType()),
        T.StructField("report_date", T.DateType()),
        T.StructField("value", T.DoubleType()),
        T.StructField("currency", T.StringType()),
        T.StructField("fetched_at", T.TimestampType()),
    ]),
    "weekly_bars": T.StructType([
        T.StructField("ticker", T.StringType()),
        T.StructField("bar_date", T.DateType()),
        T.StructField("open", T.DoubleType()),
        T.StructField("high", T.DoubleType()),
        T.StructField("low", T.DoubleType()),
        T.StructField("close", T.DoubleType()),
        T.StructField("volume", T.LongType()),
    ]),
    "daily_quotes": T.StructType([
        T.StructField("ticker", T.StringType()),
        T.StructField("quote_date", T.DateType()),
        T.StructField("close", T.DoubleType()),
        T.StructField("volume", T.LongType()),
        T.StructField("fetched_at", T.TimestampType()),
    ]),
    "quote_history": T.StructType([
        T.StructField("ticker", T.StringType()),
        T.StructField("quote_date", T.DateType()),
        T.StructField("close", T.DoubleType()),
    ]),
    "company_profiles": T.StructType([
        T.StructField("ticker", T.StringType()),
        T.StructField("long_name", T.StringType()),
        T.StructField("sector", T.StringType()),
        T.StructField("country", T.StringType()),
        T.StructField("fetched_at", T.TimestampType()),
    ]),
    "predicted_prices": T.StructType([
        T.StructField("row_index", T.LongType()),
        T.StructField("ticker", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("current_price", T.StringType()),
        T.StructField("predicted_price", T.StringType()),
    ]),
    "trade_ledgers": T.StructType([
        T.StructField("ledger_file", T.StringType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("action", T.StringType()),
        T.StructField("ticker", T.StringType()),
        T.StructField("data_price", T.StringType()),
        T.StructField("predicted_price", T.StringType()),
        T.StructField("price_discount", T.StringType()),
        T.StructField("current_price", T.StringType()),
        T.StructField("current_profit", T.StringType()),
    ]),
    "listing_pages": T.StructType([
        T.StructField("page_id", T.LongType()),
        T.StructField("crawl_id", T.LongType()),
        T.StructField("universe", T.StringType()),
        T.StructField("page_no", T.IntegerType()),
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("html", T.StringType()),
    ]),
    "universe_lists": T.StructType([
        T.StructField("line_id", T.LongType()),
        T.StructField("snapshot_id", T.LongType()),
        T.StructField("list_file", T.StringType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("line", T.StringType()),
    ]),
    "strategy_configs": T.StructType([
        T.StructField("config_id", T.LongType()),
        T.StructField("universe", T.StringType()),
        T.StructField("family", T.StringType()),
        T.StructField("prep_params", T.StringType()),
        T.StructField("model_params", T.StringType()),
        T.StructField("price_discount", T.DoubleType()),
        T.StructField("allow_short", T.BooleanType()),
        T.StructField("created_at", T.TimestampType()),
    ]),
}


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Scan one raw table with its declared schema."""
    reader = spark.read
    schema = SCHEMAS.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(root, name))


class Tables:
    """Lazy accessor for the tables of one data folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return read_table(self.spark, self.root, name)
