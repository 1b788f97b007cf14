"""Company-by-report panel: assembly, rejections, legacy export, funnel.

A panel row is (snapshot_id, universe, company_id, ticker, report_seq,
report_date, price, items) where ``items`` maps line-item labels to values;
a missing item is absent from the map. Per-universe statistics group by
(snapshot_id, universe).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

UNIVERSE = ["snapshot_id", "universe"]
PANEL_COLUMNS = ["snapshot_id", "universe", "company_id", "ticker", "report_seq",
                 "report_date", "price", "items"]
PANEL_SCHEMA = ("snapshot_id bigint, universe string, company_id bigint, ticker string, report_seq int, "
                "report_date date, price double, items map<string,double>")
REASONS = ("no_statements", "no_bars", "coverage", "price_count", "bad_price")


def ticker_status(latest: DataFrame, coverage: DataFrame, priced: DataFrame) -> DataFrame:
    """Per ticker with statements: 'panel' or the first reason it is left out.

    Tickers without statements have no row; callers treat them as
    'no_statements'.
    """
    with_statements = latest.select("ticker").distinct()
    prices = priced.groupBy("ticker").agg(
        F.min("price").alias("min_price"), F.max(F.col("price").isNull()).alias("lacks_price"))
    j = (with_statements.join(coverage.select("ticker", "status"), "ticker", "left")
         .join(prices, "ticker", "left"))
    status = (F.when(F.col("status").isNull() | (F.col("status") == "no_bars"), F.lit("no_bars"))
              .when(F.col("status") == "coverage", F.lit("coverage"))
              .when(F.col("lacks_price") | ~(F.col("min_price") > 0), F.lit("bad_price"))
              .when(F.col("min_price").isNull(), F.lit("price_count"))
              .otherwise(F.lit("panel")))
    return j.select("ticker", status.alias("status"))


def build_panel(lists: DataFrame, priced: DataFrame, items: DataFrame,
                status: DataFrame) -> DataFrame:
    """Listed companies with priced reports and their item maps.

    ``lists`` is (snapshot_id, universe, company_id, ticker); a ticker listed
    in several universes appears in each. Companies with any missing or
    non-positive price are left out whole.
    """
    good = status.filter(F.col("status") == "panel").select("ticker")
    reports = priced.join(good, "ticker", "left_semi").join(
        items.select("ticker", "report_date", "items"), ["ticker", "report_date"], "left")
    reports = reports.withColumn(
        "items", F.coalesce("items", F.create_map().cast("map<string,double>")))
    listed = lists.select("snapshot_id", "universe", "company_id", "ticker")
    return listed.join(reports, "ticker").select(*PANEL_COLUMNS)


def panel_rejections(lists: DataFrame, status: DataFrame) -> DataFrame:
    listed = lists.select("snapshot_id", "universe", "company_id", "ticker")
    j = listed.join(status, "ticker", "left")
    reason = F.coalesce(F.col("status"), F.lit("no_statements"))
    return j.filter(reason != "panel").select(
        "snapshot_id", "universe", "company_id", "ticker", reason.alias("reason"))


def universe_items(panel: DataFrame) -> DataFrame:
    """Distinct item labels per universe."""
    return panel.select(*UNIVERSE, F.explode(F.map_keys("items")).alias("item")).distinct()


def legacy_panel_export(panel: DataFrame) -> DataFrame:
    """Flat legacy rows: 'company.report' key, price, every universe item
    with -1 where the report lacks it.

    The item list of a universe (a few hundred labels) is gathered once per
    universe and joined to its rows; the per-universe table is small.
    """
    lists = universe_items(panel).groupBy(*UNIVERSE).agg(F.map_from_entries(F.array_sort(
        F.collect_list(F.struct("item", F.lit(-1.0).alias("gap"))))).alias("gaps"))
    empty = F.map_from_entries(F.array().cast("array<struct<key:string,value:double>>"))
    j = panel.join(F.broadcast(lists), UNIVERSE, "left").withColumn("gaps", F.coalesce("gaps", empty))
    return j.select(
        *UNIVERSE,
        F.concat_ws(".", F.col("company_id").cast("string"),
                    F.col("report_seq").cast("string")).alias("legacy_key"),
        F.col("price").alias("stock_price"),
        F.map_zip_with("gaps", "items", lambda _, gap, value: F.coalesce(value, gap)).alias("items"))


def universe_quality_report(lists: DataFrame, status: DataFrame, panel: DataFrame) -> DataFrame:
    listed = lists.select(*UNIVERSE, "company_id", "ticker").join(status, "ticker", "left")
    s = F.coalesce(F.col("status"), F.lit("no_statements"))
    funnel = listed.groupBy(*UNIVERSE).agg(
        F.count(F.lit(1)).alias("listed"),
        F.count_if(s != "no_statements").alias("with_statements"),
        F.count_if(s.isin("price_count", "bad_price", "panel")).alias("coverage_ok"),
        F.count_if(s == "panel").alias("in_panel"))
    reports = panel.groupBy(*UNIVERSE).agg(F.count(F.lit(1)).alias("panel_reports"))
    items = universe_items(panel).groupBy(*UNIVERSE).agg(F.count(F.lit(1)).alias("items"))
    out = funnel.join(reports, UNIVERSE, "left").join(items, UNIVERSE, "left")
    return out.select(*UNIVERSE, "listed", "with_statements", "coverage_ok", "in_panel",
                      F.coalesce("panel_reports", F.lit(0)).cast("bigint").alias("panel_reports"),
                      F.coalesce("items", F.lit(0)).cast("bigint").alias("items"))


def approx_price_quantiles(panel: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate 10/25/50/75/90th price percentiles per universe.

    ``percentile_approx`` keeps a bounded quantile summary per group
    (relative rank error 1/accuracy), merged across partitions.
    """
    q = F.percentile_approx("price", [0.1, 0.25, 0.5, 0.75, 0.9], accuracy)
    agg = panel.groupBy(*UNIVERSE).agg(F.count(F.lit(1)).alias("rows"), q.alias("q"))
    return agg.select(*UNIVERSE, "rows", *[F.col("q")[i].alias(n) for i, n in
                                          enumerate(["p10", "p25", "p50", "p75", "p90"])])


def build_panel_sql(lists_sql: str, latest_sql: str, coverage_sql: str, attach_sql: str,
                    items_sql: str) -> str:
    """Reference SQL (DuckDB) for the panel, from the SQL of its inputs."""
    return f"""
WITH lists AS ({lists_sql}), lv AS ({latest_sql}), cov AS ({coverage_sql}),
pr AS ({attach_sql}), it AS ({items_sql}),
st AS (SELECT t.ticker,
         CASE WHEN c.status IS NULL OR c.status = 'no_bars' THEN 'no_bars'
              WHEN c.status = 'coverage' THEN 'coverage'
              WHEN p.mp IS NULL THEN 'price_count'
              WHEN NOT (p.mp > 0) THEN 'bad_price' ELSE 'panel' END AS status
       FROM (SELECT DISTINCT ticker FROM lv) t LEFT JOIN cov c USING (ticker)
       LEFT JOIN (SELECT ticker, min(price) AS mp FROM pr GROUP BY 1) p USING (ticker))
SELECT l.snapshot_id, l.universe, l.company_id, l.ticker, pr.report_seq, pr.report_date,
       pr.price, coalesce(it.items, MAP {{}}::MAP(VARCHAR, DOUBLE)) AS items
FROM lists l JOIN st ON st.ticker = l.ticker AND st.status = 'panel'
JOIN pr ON pr.ticker = l.ticker
LEFT JOIN it ON it.ticker = pr.ticker AND it.report_date = pr.report_date
"""
