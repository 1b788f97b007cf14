"""Statement line items: validation, current values, restatements, report dates.

``statement_lines`` is the largest table and is skewed: one ticker is polled
far more often than the rest, so its report keys repeat with many fetch
times. Every reduction here is a grouped aggregate on the full line-item key,
over which the repeats of that ticker spread evenly; windows only run after the
data is reduced to report dates.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

STATEMENTS = ("income", "balance", "cashflow")
KEY = ["ticker", "statement", "item", "report_date"]
INF = float("inf")


def rejection_reason(lines: DataFrame | None = None) -> Column:
    """First rule a fetched row breaks, or NULL: bad_statement,
    future_report (report after the fetch date), not_finite (NaN or inf)."""
    v = F.col("value")
    return (F.when(~F.col("statement").isin(*STATEMENTS) | F.col("statement").isNull(),
                   F.lit("bad_statement"))
            .when(F.col("report_date") > F.to_date("fetched_at"), F.lit("future_report"))
            .when(F.isnan(v) | (F.abs(v) == F.lit(INF)), F.lit("not_finite")))


def validate_statement_lines(lines: DataFrame) -> DataFrame:
    """Rows that cannot enter the panel, with the first failing reason."""
    return lines.withColumn("reason", rejection_reason()).filter(F.col("reason").isNotNull())


def reject_counts(rejected: DataFrame) -> DataFrame:
    return rejected.groupBy("reason").agg(F.count(F.lit(1)).alias("rows"))


def usable_lines(lines: DataFrame) -> DataFrame:
    """Rows that may enter the panel; a NaN value is read as missing."""
    r = rejection_reason()
    keep = r.isNull() | ((r == "not_finite") & F.isnan("value"))
    return lines.filter(keep).withColumn(
        "value", F.when(F.isnan("value"), F.lit(None).cast("double")).otherwise(F.col("value")))


def latest_statement_values(lines: DataFrame) -> DataFrame:
    """Current value per line item: newest fetch, then largest value, NULL last.

    Order-independent and idempotent: a late-arriving older row never wins,
    repeated rows change nothing.
    """
    # Dealt out before they are sorted: a piece of a Parquet file can hold tens of millions
    # of these rows, and combining them where they are read would sort them all at once.
    dealt = usable_lines(lines).select(*KEY, "value", "fetched_at").repartition(*KEY)
    # Rows are sorted by the number of their report first: numbers compare faster than labels.
    best = dealt.groupBy(F.xxhash64("ticker", "report_date").alias("_report"), *KEY).agg(F.max(F.struct(
        F.col("fetched_at"), F.col("value").isNotNull().alias("has_value"),
        F.col("value"))).alias("b"))
    return best.select(*KEY, F.col("b.value").alias("value"),
                       F.col("b.fetched_at").alias("fetched_at"))


def restatement_report(lines: DataFrame) -> DataFrame:
    """Per ticker: keys with two or more distinct values, and the largest
    relative change among them."""
    v = F.when(F.isnan("value"), F.lit(None).cast("double")).otherwise(F.col("value"))
    keyed = lines.select(*KEY, v.alias("v")).filter(F.col("v").isNotNull()).groupBy(*KEY).agg(
        F.min("v").alias("lo"), F.max("v").alias("hi"))
    restated = F.col("hi") > F.col("lo")
    change = (F.col("hi") - F.col("lo")) / F.greatest(F.abs("lo"), F.abs("hi"))
    per = keyed.groupBy("ticker").agg(
        F.count_if(restated).alias("restated_keys"),
        F.count(F.lit(1)).alias("keys"),
        F.max(F.when(restated, change)).alias("max_change"))
    return per.filter(F.col("restated_keys") > 0)


def approx_item_coverage(lines: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct reporting tickers per (statement, item).

    HyperLogLog++ keeps a fixed-size sketch per group, so the aggregate is
    partial on the map side and its memory does not grow with the data.
    """
    has = F.col("value").isNotNull() & ~F.isnan("value")
    return lines.filter(has).groupBy("statement", "item").agg(
        F.approx_count_distinct("ticker", rsd).alias("tickers"),
        F.count(F.lit(1)).alias("rows"))


def report_dates(latest: DataFrame) -> DataFrame:
    """Distinct report dates per ticker (any statement)."""
    return latest.select("ticker", "report_date").distinct()


def drop_off_cycle_reports(latest: DataFrame) -> DataFrame:
    """Mark each report date kept or dropped as an off-cycle copy.

    Newest first, a date is dropped when its newer neighbour has the same
    year and another month; the neighbour counts even if itself dropped.
    """
    dates = report_dates(latest)
    w = Window.partitionBy("ticker").orderBy(F.col("report_date").desc())
    newer = F.lag("report_date").over(w)
    dropped = (F.year("report_date") == F.year(newer)) & (F.month("report_date") != F.month(newer))
    return dates.select("ticker", "report_date",
                        (~F.coalesce(dropped, F.lit(False))).alias("kept"))


def kept_report_dates(off_cycle: DataFrame) -> DataFrame:
    return off_cycle.filter("kept").select("ticker", "report_date")


def report_items(latest: DataFrame, off_cycle: DataFrame) -> DataFrame:
    """Wide record per kept report: map of item label to value.

    An item reported under several statements takes the value of the
    statement first in alphabetical order.
    """
    # Dealt out by report once; a report has a few hundred values, so the choice among
    # statements is made in its own sorted list.
    vals = latest.filter(F.col("value").isNotNull()).join(
        kept_report_dates(off_cycle), ["ticker", "report_date"], "left_semi").repartition(
        "ticker", "report_date")
    per_report = vals.groupBy("ticker", "report_date").agg(
        F.array_sort(F.collect_list(F.struct("item", "statement", "value"))).alias("_values"))
    first = F.filter("_values", lambda v, i: (i == 0) | (v["item"] != F.col("_values")[i - 1]["item"]))
    items = F.map_from_entries(F.transform(first, lambda v: F.struct(v["item"], v["value"])))
    return per_report.select("ticker", "report_date", items.alias("items")).withColumn(
        "n_items", F.size("items").cast("int"))


_REASON_SQL = """CASE WHEN statement NOT IN ('income', 'balance', 'cashflow') THEN 'bad_statement'
  WHEN report_date > CAST(fetched_at AS DATE) THEN 'future_report'
  WHEN isnan(value) OR isinf(value) THEN 'not_finite' END"""

VALIDATE_STATEMENT_LINES_SQL = f"""
SELECT * FROM (SELECT ticker, statement, item, report_date, value, currency, fetched_at,
  {_REASON_SQL} AS reason FROM statement_lines) WHERE reason IS NOT NULL
"""

LATEST_STATEMENT_VALUES_SQL = f"""
WITH u AS (SELECT ticker, statement, item, report_date, fetched_at,
             CASE WHEN isnan(value) THEN NULL ELSE value END AS value
           FROM (SELECT *, {_REASON_SQL} AS r FROM statement_lines)
           WHERE r IS NULL OR (r = 'not_finite' AND isnan(value))),
r AS (SELECT *, row_number() OVER (PARTITION BY ticker, statement, item, report_date
        ORDER BY fetched_at DESC, value DESC NULLS LAST) AS rn FROM u)
SELECT ticker, statement, item, report_date, value, fetched_at FROM r WHERE rn = 1
"""

DROP_OFF_CYCLE_REPORTS_SQL = f"""
WITH d AS (SELECT DISTINCT ticker, report_date FROM ({LATEST_STATEMENT_VALUES_SQL})),
l AS (SELECT *, lag(report_date) OVER (PARTITION BY ticker ORDER BY report_date DESC) AS nb FROM d)
SELECT ticker, report_date,
  NOT coalesce(year(report_date) = year(nb) AND month(report_date) <> month(nb), FALSE) AS kept
FROM l
"""

RESTATEMENT_REPORT_SQL = """
WITH k AS (SELECT ticker, statement, item, report_date, min(v) AS lo, max(v) AS hi
           FROM (SELECT *, CASE WHEN isnan(value) THEN NULL ELSE value END AS v FROM statement_lines)
           WHERE v IS NOT NULL GROUP BY 1, 2, 3, 4)
SELECT ticker, count(*) FILTER (WHERE hi > lo) AS restated_keys, count(*) AS keys,
  max(CASE WHEN hi > lo THEN (hi - lo) / greatest(abs(lo), abs(hi)) END) AS max_change
FROM k GROUP BY ticker HAVING count(*) FILTER (WHERE hi > lo) > 0
"""

REPORT_ITEMS_SQL = f"""
WITH lv AS ({LATEST_STATEMENT_VALUES_SQL}),
kd AS (SELECT ticker, report_date FROM ({DROP_OFF_CYCLE_REPORTS_SQL}) WHERE kept),
pi AS (SELECT ticker, report_date, item, arg_min(value, statement) AS value
       FROM lv SEMI JOIN kd USING (ticker, report_date) WHERE value IS NOT NULL GROUP BY 1, 2, 3)
SELECT ticker, report_date, map_from_entries(list((item, value) ORDER BY item)) AS items,
  count(*)::INT AS n_items
FROM pi GROUP BY 1, 2
"""
