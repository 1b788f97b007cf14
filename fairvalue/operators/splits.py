"""Time-based holdout: each company's newest surviving report is its test row.

Windows here are partitioned by (run, company): a company has a handful of
annual reports, so every window partition is small whatever the data size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

UNIVERSE = ["snapshot_id", "universe"]


def _company(keys: list[str]) -> list[str]:
    return [*keys, "company_id"]


def _newest_first(keys: list[str]) -> Window:
    return Window.partitionBy(*_company(keys)).orderBy(F.col("report_seq").desc())


def latest_report(rows: DataFrame, keys: list[str] = UNIVERSE) -> DataFrame:
    """Newest surviving row (highest report_seq) per company."""
    r = rows.withColumn("_r", F.row_number().over(_newest_first(keys)))
    return r.filter(F.col("_r") == 1).drop("_r")


def drop_first_report_only(rows: DataFrame, keys: list[str] = UNIVERSE) -> DataFrame:
    """Companies flagged not kept when their newest surviving report is number 1."""
    newest = rows.groupBy(*_company(keys)).agg(F.max("report_seq").alias("newest_seq"))
    return newest.select(*_company(keys), F.col("newest_seq").cast("int"),
                         (F.col("newest_seq") != 1).alias("kept"))


def split_rows(rows: DataFrame, keys: list[str] = UNIVERSE, offset: int = 0,
               restrict: bool = False) -> DataFrame:
    """Label rows 'test' or 'train'.

    ``offset`` discards each company's ``offset`` newest reports first (1 for
    the prior-year split). Companies whose newest remaining report is number
    1 are dropped; the newest remaining row is 'test', older rows 'train'.
    With ``restrict``, test rows of companies without a train row are dropped.
    """
    w = _newest_first(keys)
    r = rows.withColumn("_r", F.row_number().over(w)).filter(F.col("_r") > offset)
    wc = Window.partitionBy(*_company(keys))
    r = (r.withColumn("_newest", F.max("report_seq").over(wc))
         .withColumn("_n", F.count(F.lit(1)).over(wc))
         .filter(F.col("_newest") != 1))
    split = F.when(F.col("_r") == offset + 1, F.lit("test")).otherwise(F.lit("train"))
    r = r.withColumn("split", split)
    if restrict:
        r = r.filter((F.col("split") == "train") | (F.col("_n") > 1))
    return r.drop("_r", "_newest", "_n")


def holdout_split(rows: DataFrame, keys: list[str] = UNIVERSE) -> DataFrame:
    return split_rows(rows, keys, 0, restrict=False)


def restrict_to_trained(rows: DataFrame, keys: list[str] = UNIVERSE) -> DataFrame:
    return split_rows(rows, keys, 0, restrict=True)


def holdout_split_prior_year(rows: DataFrame, keys: list[str] = UNIVERSE) -> DataFrame:
    return split_rows(rows, keys, 1, restrict=True)


def entry_exit_pairs(split: DataFrame, keys: list[str] = UNIVERSE,
                     extra: list[str] | None = None) -> DataFrame:
    """Per tested company: newest train row (entry) and the test row (exit).

    ``split`` is a restricted split carrying ``price``; ``extra`` columns of
    the entry row (such as features) are passed through.
    """
    extra = extra or []
    train = split.filter(F.col("split") == "train")
    w = _newest_first(keys)
    entry = train.withColumn("_r", F.row_number().over(w)).filter(F.col("_r") == 1).select(
        *_company(keys), F.col("report_seq").alias("entry_seq"),
        F.col("price").alias("entry_price"), *extra)
    exit_ = split.filter(F.col("split") == "test").select(
        *_company(keys), F.col("report_seq").alias("exit_seq"),
        F.col("price").alias("exit_price"))
    return entry.join(exit_, _company(keys)).select(
        *_company(keys), F.col("entry_seq").cast("int"), "entry_price",
        F.col("exit_seq").cast("int"), "exit_price", *extra)
