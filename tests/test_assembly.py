import datetime as dt

import pytest
from pyspark.sql import functions as F

from fairvalue.operators import bars as B
from fairvalue.operators import statements as S
from fairvalue.plans.assembly import Assembly, refresh_panel
from fairvalue.sources.tables import read_table
from tests.conftest import assert_same, rows_of


def _asm(spark, root):
    return Assembly.from_tables(spark, root)


def test_validate_and_latest(spark, sf_dir, duck):
    a = _asm(spark, sf_dir)
    assert_same(S.validate_statement_lines(a.statement_lines), duck, S.VALIDATE_STATEMENT_LINES_SQL)
    assert_same(a.latest, duck, S.LATEST_STATEMENT_VALUES_SQL)
    assert_same(S.restatement_report(a.statement_lines), duck, S.RESTATEMENT_REPORT_SQL)


def test_off_cycle_and_items(spark, sf_dir, duck):
    a = _asm(spark, sf_dir)
    assert_same(a.off_cycle, duck, S.DROP_OFF_CYCLE_REPORTS_SQL)
    assert_same(a.items, duck, S.REPORT_ITEMS_SQL)


def test_bar_chain(spark, sf_dir, duck):
    a = _asm(spark, sf_dir)
    sql = B.chain_sql(S.DROP_OFF_CYCLE_REPORTS_SQL)
    assert_same(a.clean_bars, duck, B.CLEAN_WEEKLY_BARS_SQL)
    assert_same(a.span_bars, duck, sql["span_bars"])
    assert_same(a.coverage, duck, sql["coverage"])
    assert_same(a.samples, duck, sql["samples"])
    assert_same(a.priced, duck, sql["attach"])
    near = B.attach_report_prices_nearest(a.off_cycle, a.coverage, a.clean_bars)
    assert_same(near, duck, sql["nearest"])


def test_off_cycle_hand_case(spark):
    ts = dt.datetime(2024, 6, 1)
    rows = [("X", "income", "Revenue", d, 1.0, "USD", ts) for d in
            (dt.date(2023, 12, 31), dt.date(2023, 9, 30), dt.date(2023, 9, 15), dt.date(2022, 12, 31))]
    df = spark.createDataFrame(rows, "ticker string, statement string, item string, report_date date, "
                                     "value double, currency string, fetched_at timestamp")
    marks = {r["report_date"]: r["kept"] for r in S.drop_off_cycle_reports(
        S.latest_statement_values(df)).collect()}
    assert [d for d, k in marks.items() if not k] == [dt.date(2023, 9, 30)]


def test_price_pairing_hand_case(spark):
    ts = dt.datetime(2024, 6, 1)
    dates = [dt.date(2021, 12, 31), dt.date(2022, 12, 31), dt.date(2023, 12, 31)]
    lines = spark.createDataFrame(
        [("X", "income", "Revenue", d, 1.0, "USD", ts) for d in dates],
        "ticker string, statement string, item string, report_date date, value double, "
        "currency string, fetched_at timestamp")
    start = dt.date(2022, 1, 3)
    bars = spark.createDataFrame(
        [("X", start + dt.timedelta(weeks=i), 10.0 + i, 0.0, 0.0, 0.0, 1) for i in range(104)],
        "ticker string, bar_date date, open double, high double, low double, close double, volume bigint")
    a = Assembly(lines, bars)
    got = sorted((r["report_seq"], r["price"]) for r in a.priced.collect())
    assert got == [(1, 10.0), (2, 62.0), (3, 113.0)]


def test_coverage_boundary(spark):
    ts = dt.datetime(2024, 6, 1)
    lines = spark.createDataFrame(
        [("A", "income", "R", dt.date(2022, 12, 31), 1.0, "USD", ts),
         ("A", "income", "R", dt.date(2023, 12, 31), 1.0, "USD", ts),
         ("B", "income", "R", dt.date(2022, 12, 31), 1.0, "USD", ts),
         ("B", "income", "R", dt.date(2023, 12, 31), 1.0, "USD", ts)],
        "ticker string, statement string, item string, report_date date, value double, "
        "currency string, fetched_at timestamp")
    first_a = dt.date(2022, 12, 31) + dt.timedelta(days=80)
    first_b = dt.date(2022, 12, 31) + dt.timedelta(days=81)
    last = dt.date(2023, 12, 25)
    bars = spark.createDataFrame(
        [("A", first_a, 1.0, 0.0, 0.0, 0.0, 1), ("A", last, 1.0, 0.0, 0.0, 0.0, 1),
         ("B", first_b, 1.0, 0.0, 0.0, 0.0, 1), ("B", last, 1.0, 0.0, 0.0, 0.0, 1)],
        "ticker string, bar_date date, open double, high double, low double, close double, volume bigint")
    cov = {r["ticker"]: r["status"] for r in Assembly(lines, bars).coverage.collect()}
    assert cov == {"A": "ok", "B": "coverage"}


def test_panel_laws(spark, sf_dir):
    a = _asm(spark, sf_dir)
    listed = a.lists.count()
    panel_companies = a.panel.select("snapshot_id", "universe", "company_id").distinct().count()
    rej = a.rejections
    assert listed == panel_companies + rej.count()
    assert rej.join(a.panel, ["snapshot_id", "universe", "company_id"], "left_semi").count() == 0
    assert a.panel.filter(F.col("price") <= 0).count() == 0
    q = a.quality().collect()
    for r in q:
        assert r["listed"] >= r["with_statements"] >= r["coverage_ok"] >= r["in_panel"]


def test_company_with_a_missing_price_is_left_out(spark):
    from fairvalue.operators.panel import ticker_status
    latest = spark.createDataFrame([("A",), ("B",), ("C",)], "ticker string")
    coverage = spark.createDataFrame([(t, "ok") for t in "ABC"], "ticker string, status string")
    priced = spark.createDataFrame([("A", 1.0), ("A", None), ("B", 1.0)], "ticker string, price double")
    assert dict(ticker_status(latest, coverage, priced).collect()) == {"A": "bad_price", "B": "panel", "C": "price_count"}


def test_refresh_updates_rejections_and_repeats_without_change(spark, small_dir):
    """Companies whose statements all came late: rejected before, in the panel after."""
    full = _asm(spark, small_dir)
    late = full.panel.select("ticker").distinct().orderBy("ticker").limit(5)
    old = Assembly(full.statement_lines.join(late, "ticker", "left_anti"), full.weekly_bars, full.universe_lists)
    inputs = full.statement_lines, full.weekly_bars, full.universe_lists, late
    panel, rejected = refresh_panel(old.panel, old.rejections, *inputs)
    assert rows_of(panel) == rows_of(full.panel) != rows_of(old.panel)
    assert rows_of(rejected) == rows_of(full.rejections) != rows_of(old.rejections)
    again = refresh_panel(panel, rejected, *inputs)
    assert rows_of(again[0]) == rows_of(panel) and rows_of(again[1]) == rows_of(rejected)


def test_price_pairing_appends_the_last_bar_or_leaves_a_company_out(spark):
    # P has three bars for two reports (positions 0 and 2), Q two for two (one sample and the
    # last bar), R three for one (two samples, one too many).
    day = dt.date(2022, 1, 3)
    dates = [("P", 2), ("Q", 2), ("R", 1)]
    off_cycle = spark.createDataFrame(
        [(t, dt.date(2020 + k, 12, 31), True) for t, n in dates for k in range(n)],
        "ticker string, report_date date, kept boolean")
    coverage = off_cycle.select("ticker", F.lit("ok").alias("status")).distinct()
    bars = spark.createDataFrame(
        [(t, day + dt.timedelta(weeks=i), 10.0 + i) for t, n in (("P", 3), ("Q", 2), ("R", 3)) for i in range(n)],
        "ticker string, bar_date date, open double")
    priced = B.attach_report_prices(off_cycle, coverage, bars, stride=2)
    assert rows_of(priced, ["ticker", "report_seq", "price"]) == [
        ("P", 1, 10.0), ("P", 2, 12.0), ("Q", 1, 10.0), ("Q", 2, 11.0)]


def test_price_pairing_sorts_little(spark, small_dir):
    # Every sort of a task holds memory of its own, whatever the number of rows.
    a = _asm(spark, small_dir)
    plan = B.attach_report_prices(a.off_cycle, a.coverage, a.span_bars)._jdf.queryExecution().sparkPlan().toString()
    assert plan.count("Window") + plan.count("Join") <= 7


def test_report_items_are_dealt_out_once(spark, small_dir):
    a = _asm(spark, small_dir)
    plan = S.report_items(a.latest, a.off_cycle)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning(ticker") == 1


@pytest.mark.parametrize("step, table", [(S.latest_statement_values, "statement_lines"), (B.clean_weekly_bars, "weekly_bars")])
def test_rows_are_not_sorted_where_they_are_read(spark, small_dir, step, table):
    # A piece of a compressed file can hold far more rows than one task should sort.
    plan = step(read_table(spark, small_dir, table))._jdf.queryExecution().executedPlan().toString()
    before_exchange = plan.rsplit("Exchange", 1)[1]
    assert "Scan parquet" in before_exchange
    assert "Sort" not in before_exchange and "Aggregate" not in before_exchange


def test_item_of_several_statements_has_the_value_of_the_first(spark):
    day = dt.date(2022, 12, 31)
    latest = spark.createDataFrame(
        [("A", "income", "Net", day, 1.0), ("A", "cashflow", "Net", day, 2.0), ("A", "balance", "Net", day, None),
         ("A", "income", "Cash", day, 3.0)], "ticker string, statement string, item string, report_date date, value double")
    off_cycle = spark.createDataFrame([("A", day, True)], "ticker string, report_date date, kept boolean")
    report, = S.report_items(latest, off_cycle).collect()
    assert (report["items"], report["n_items"]) == ({"Cash": 3.0, "Net": 2.0}, 2)


def test_panel_is_stored_for_all_cores(spark, small_dir):
    """Its rows are small once compressed, but costly to prepare."""
    panel = Assembly.from_tables(spark, small_dir).panel
    assert len(panel.inputFiles()) == int(spark.conf.get("spark.sql.shuffle.partitions"))
