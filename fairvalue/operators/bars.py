"""Weekly bars: cleaning, report-span selection, coverage checks and pricing.

Bars per ticker are bounded (one per week), so windows partitioned by
ticker are safe here; the statement side enters only as a few kept report
dates per ticker.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fairvalue.operators.statements import kept_report_dates

MAX_GAP_DAYS = 80
STRIDE = 52


def clean_weekly_bars(bars: DataFrame) -> DataFrame:
    """One bar per (ticker, bar_date); NULL/NaN opens dropped; copies resolved
    by largest open, then largest close."""
    # Dealt out by ticker before they are sorted, which serves the joins on ticker that follow.
    usable = bars.filter(F.col("open").isNotNull() & ~F.isnan("open")).repartition("ticker")
    best = usable.groupBy("ticker", "bar_date").agg(
        F.max(F.struct("open", "close", "high", "low", "volume")).alias("b"))
    return best.select("ticker", "bar_date", F.col("b.open").alias("open"),
                       F.col("b.high").alias("high"), F.col("b.low").alias("low"),
                       F.col("b.close").alias("close"), F.col("b.volume").alias("volume"))


def report_spans(off_cycle: DataFrame) -> DataFrame:
    """Oldest and newest kept report date and their count, per ticker."""
    return kept_report_dates(off_cycle).groupBy("ticker").agg(
        F.min("report_date").alias("oldest"), F.max("report_date").alias("newest"),
        F.count(F.lit(1)).cast("int").alias("n_reports"))


def bars_in_report_span(off_cycle: DataFrame, clean_bars: DataFrame) -> DataFrame:
    """Bars with oldest kept date <= bar_date < newest kept date."""
    spans = report_spans(off_cycle)
    joined = clean_bars.select("ticker", "bar_date", "open").join(spans, "ticker")
    inside = (F.col("bar_date") >= F.col("oldest")) & (F.col("bar_date") < F.col("newest"))
    return joined.filter(inside).select("ticker", "bar_date", "open")


def check_price_coverage(off_cycle: DataFrame, span_bars: DataFrame,
                         max_days: int = MAX_GAP_DAYS) -> DataFrame:
    """Per ticker: do the bars reach both ends of the report span?"""
    spans = report_spans(off_cycle)
    stats = span_bars.groupBy("ticker").agg(
        F.count(F.lit(1)).cast("int").alias("n_bars"),
        F.min("bar_date").alias("first_bar"), F.max("bar_date").alias("last_bar"))
    j = spans.join(stats, "ticker", "left")
    first_gap = F.abs(F.datediff("first_bar", "oldest"))
    last_gap = F.abs(F.datediff("last_bar", "newest"))
    n_bars = F.coalesce("n_bars", F.lit(0))
    status = (F.when(n_bars == 0, F.lit("no_bars"))
              .when((first_gap > max_days) | (last_gap > max_days), F.lit("coverage"))
              .otherwise(F.lit("ok")))
    return j.select("ticker", "n_reports", n_bars.cast("int").alias("n_bars"),
                    first_gap.cast("int").alias("first_gap"),
                    last_gap.cast("int").alias("last_gap"), status.alias("status"))


def sample_bars(span_bars: DataFrame, stride: int = STRIDE) -> DataFrame:
    """Bars at positions 0, stride, 2*stride ... of each ticker's span."""
    w = Window.partitionBy("ticker").orderBy("bar_date")
    pos = F.row_number().over(w) - 1
    return span_bars.withColumn("_pos", pos).filter(F.col("_pos") % stride == 0).select(
        "ticker", (F.col("_pos") / stride).cast("int").alias("sample_no"), "bar_date", "open")


def numbered_reports(off_cycle: DataFrame, coverage: DataFrame) -> DataFrame:
    """Kept reports of tickers with coverage 'ok', numbered 1..n from the oldest."""
    ok = coverage.filter(F.col("status") == "ok").select("ticker")
    kept = kept_report_dates(off_cycle).join(ok, "ticker", "left_semi")
    w = Window.partitionBy("ticker").orderBy("report_date")
    return kept.withColumn("report_seq", F.row_number().over(w).cast("int"))


def attach_report_prices(off_cycle: DataFrame, coverage: DataFrame, span_bars: DataFrame,
                         stride: int = STRIDE) -> DataFrame:
    """Pair the k-th oldest sampled bar with the k-th oldest report.

    When sample and report counts differ, the last bar in span is appended as
    the newest sample; a ticker whose counts still differ gives no rows.
    """
    reports = numbered_reports(off_cycle, coverage).withColumn(
        "n", F.count(F.lit(1)).over(Window.partitionBy("ticker")))
    spans = span_bars.groupBy("ticker").agg(
        F.ceil(F.count(F.lit(1)) / stride).alias("m"), F.max("bar_date").alias("last_date"),
        F.max_by("open", "bar_date").alias("last_open"))
    samples = sample_bars(span_bars, stride).select(
        "ticker", (F.col("sample_no") + 1).alias("report_seq"), "bar_date", "open")
    paired = reports.join(spans, "ticker").filter(F.col("n").isin(F.col("m"), F.col("m") + 1)).join(
        samples, ["ticker", "report_seq"], "left")
    appended = F.col("report_seq") > F.col("m")
    return paired.select("ticker", "report_seq", "report_date",
                         F.when(appended, F.col("last_open")).otherwise(F.col("open")).alias("price"),
                         F.when(appended, F.col("last_date")).otherwise(F.col("bar_date")).alias("price_date"))


def attach_report_prices_nearest(off_cycle: DataFrame, coverage: DataFrame,
                                 clean_bars: DataFrame, max_days: int = MAX_GAP_DAYS) -> DataFrame:
    """Each kept report takes the open of the bar nearest its date (ties to
    the earlier bar) within ``max_days``; otherwise NULL.

    As-of join without pairing every report with every bar: bars and reports
    are bucketed by day number into buckets of ``max_days + 1`` days, each
    report probes only the buckets its window can touch (three at most), and
    the equi-join on (ticker, bucket) is followed by the distance filter.
    """
    width = max_days + 1
    reports = numbered_reports(off_cycle, coverage)
    day = F.datediff(F.col("report_date"), F.lit("1970-01-01"))
    probes = reports.select(
        "ticker", "report_seq", "report_date",
        F.explode(F.sequence(F.floor((day - max_days) / width),
                             F.floor((day + max_days) / width))).alias("bucket"))
    bday = F.datediff(F.col("bar_date"), F.lit("1970-01-01"))
    bars = clean_bars.select("ticker", "bar_date", "open",
                             F.floor(bday / width).alias("bucket"))
    cand = probes.join(bars, ["ticker", "bucket"]).withColumn(
        "dist", F.abs(F.datediff("bar_date", "report_date"))).filter(F.col("dist") <= max_days)
    best = cand.groupBy("ticker", "report_seq").agg(
        F.min(F.struct("dist", "bar_date", "open")).alias("b"))
    out = reports.join(best, ["ticker", "report_seq"], "left")
    return out.select("ticker", "report_seq", "report_date", F.col("b.open").alias("price"),
                      F.col("b.bar_date").alias("price_date"))


CLEAN_WEEKLY_BARS_SQL = """
SELECT ticker, bar_date, open, high, low, close, volume FROM (
  SELECT *, row_number() OVER (PARTITION BY ticker, bar_date
    ORDER BY open DESC, close DESC NULLS LAST, high DESC NULLS LAST, low DESC NULLS LAST,
             volume DESC NULLS LAST) AS rn
  FROM weekly_bars WHERE open IS NOT NULL AND NOT isnan(open)) WHERE rn = 1
"""


def chain_sql(offcycle_sql: str) -> dict[str, str]:
    """Reference SQL for the bar-side chain, given the off-cycle marks."""
    spans = f"""SELECT ticker, min(report_date) AS oldest, max(report_date) AS newest,
        count(*)::INT AS n_reports FROM ({offcycle_sql}) WHERE kept GROUP BY 1"""
    span_bars = f"""SELECT b.ticker, b.bar_date, b.open FROM ({CLEAN_WEEKLY_BARS_SQL}) b
        JOIN ({spans}) s USING (ticker) WHERE b.bar_date >= s.oldest AND b.bar_date < s.newest"""
    coverage = f"""
WITH s AS ({spans}),
b AS (SELECT ticker, count(*) AS n_bars, min(bar_date) AS fb, max(bar_date) AS lb
      FROM ({span_bars}) GROUP BY 1)
SELECT s.ticker, s.n_reports, coalesce(b.n_bars, 0)::INT AS n_bars,
  abs(date_diff('day', s.oldest, b.fb))::INT AS first_gap,
  abs(date_diff('day', s.newest, b.lb))::INT AS last_gap,
  CASE WHEN coalesce(b.n_bars, 0) = 0 THEN 'no_bars'
       WHEN abs(date_diff('day', s.oldest, b.fb)) > 80 OR abs(date_diff('day', s.newest, b.lb)) > 80
       THEN 'coverage' ELSE 'ok' END AS status
FROM s LEFT JOIN b USING (ticker)"""
    samples = f"""SELECT ticker, ((rn - 1) // 52)::INT AS sample_no, bar_date, open FROM (
        SELECT *, row_number() OVER (PARTITION BY ticker ORDER BY bar_date) AS rn FROM ({span_bars}))
        WHERE (rn - 1) % 52 = 0"""
    attach = f"""
WITH r AS (SELECT o.ticker, o.report_date,
             row_number() OVER (PARTITION BY o.ticker ORDER BY o.report_date)::INT AS report_seq
           FROM ({offcycle_sql}) o JOIN ({coverage}) c USING (ticker) WHERE o.kept AND c.status = 'ok'),
n AS (SELECT ticker, count(*) AS n FROM r GROUP BY 1),
s AS (SELECT ticker, sample_no + 1 AS k, bar_date, open FROM ({samples})),
m AS (SELECT ticker, count(*) AS m FROM s GROUP BY 1),
l AS (SELECT ticker, max(bar_date) AS bar_date, arg_max(open, bar_date) AS open FROM ({span_bars}) GROUP BY 1),
c AS (SELECT * FROM n JOIN m USING (ticker)),
alls AS (SELECT * FROM s UNION ALL
         SELECT l.ticker, c.m + 1 AS k, l.bar_date, l.open FROM l JOIN c USING (ticker) WHERE c.m <> c.n),
ok AS (SELECT ticker FROM c WHERE m = n OR m + 1 = n)
SELECT r.ticker, r.report_seq, r.report_date, a.open AS price, a.bar_date AS price_date
FROM r JOIN alls a ON a.ticker = r.ticker AND a.k = r.report_seq
WHERE r.ticker IN (SELECT ticker FROM ok)"""
    nearest = f"""
WITH r AS (SELECT o.ticker, o.report_date,
             row_number() OVER (PARTITION BY o.ticker ORDER BY o.report_date)::INT AS report_seq
           FROM ({offcycle_sql}) o JOIN ({coverage}) c USING (ticker) WHERE o.kept AND c.status = 'ok'),
c AS (SELECT r.ticker, r.report_seq, b.bar_date, b.open,
        row_number() OVER (PARTITION BY r.ticker, r.report_seq
          ORDER BY abs(date_diff('day', r.report_date, b.bar_date)), b.bar_date) AS rn
      FROM r JOIN ({CLEAN_WEEKLY_BARS_SQL}) b ON b.ticker = r.ticker
      WHERE abs(date_diff('day', r.report_date, b.bar_date)) <= 80)
SELECT r.ticker, r.report_seq, r.report_date, c.open AS price, c.bar_date AS price_date
FROM r LEFT JOIN c ON c.ticker = r.ticker AND c.report_seq = r.report_seq AND c.rn = 1"""
    return {"span_bars": span_bars, "coverage": coverage, "samples": samples,
            "attach": attach, "nearest": nearest}
