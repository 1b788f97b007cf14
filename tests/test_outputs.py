"""Files and tables that jobs leave behind, read back."""

import csv
from pathlib import Path

from pyspark.sql import functions as F

from fairvalue.plans import assembly, ingest_jobs, panel_jobs, screening_jobs
from fairvalue.sources import ledgers, universe
from tests.conftest import assert_same, rows_of


def _csv(path) -> list[list[str]]:
    parts = sorted(Path(path).glob("*.csv"))
    return [line for part in parts for line in csv.reader(part.open(newline=""))]


def test_panel_tables(spark, small_dir, tmp_path):
    panel = panel_jobs.build_panel(spark, small_dir, str(tmp_path))
    asm = assembly.Assembly.from_tables(spark, small_dir)
    assert rows_of(panel) == rows_of(asm.panel)
    rejected = spark.read.parquet(str(tmp_path / "rejections"))
    assert rows_of(rejected, asm.rejections.columns) == rows_of(asm.rejections)
    assert {r["reason"] for r in spark.read.parquet(str(tmp_path / "quarantine")).collect()} <= {
        "bad_statement", "future_report", "not_finite"}


def test_legacy_files_keep_labels_and_numbers(spark, tmp_path):
    odd = {'Net "Other", PPE': 0.1 + 0.2, " Blank ": 1e300, "blank": -5.0, "Ünits": -1.0}
    panel = spark.createDataFrame(
        [(1, "Oils_Energy", 12, "AB", 10, None, 2.5, odd), (1, "Oils_Energy", 12, "AB", 1, None, 3.5, {}),
         (1, "Medical", 1, "CD", 1, None, 4.0, {"blank": 2.0}), (2, "Medical", 1, "CD", 1, None, 4.0, {})],
        "snapshot_id long, universe string, company_id long, ticker string, report_seq int, report_date date, "
        "price double, items map<string,double>")
    assembly.write_legacy_panel(panel, str(tmp_path / "files"))
    got = {(r[0], r[1], r[2], r[3]): (r["price"], r["items"])
           for r in assembly.read_legacy_panel(spark, str(tmp_path / "files")).collect()}
    del odd["Ünits"]
    assert got == {(1, "Oils_Energy", 12, 10): (2.5, odd), (1, "Oils_Energy", 12, 1): (3.5, {}),
                   (1, "Medical", 1, 1): (4.0, {"blank": 2.0}), (2, "Medical", 1, 1): (4.0, {})}
    assert assembly.read_legacy_panel(spark, str(tmp_path / "files"), "Medical").count() == 2


def test_legacy_lines_are_made_once(spark, tmp_path):
    made = spark.sparkContext.accumulator(0)

    @F.udf("double")
    def counted(price):
        made.add(1)
        return price

    panel = spark.createDataFrame(
        [(1, "Medical", n, "AB", 1, None, 2.0, {"Net": 1.0}) for n in range(20)],
        "snapshot_id long, universe string, company_id long, ticker string, report_seq int, report_date date, "
        "price double, items map<string,double>")
    assembly.write_legacy_panel(panel.withColumn("price", counted("price")), str(tmp_path / "files"))
    assert made.value == 20


def test_ticker_lists_go_on_after_a_stop(spark, small_dir, tmp_path):
    first = rows_of(ingest_jobs.collect_universe_lists(spark, small_dir, str(tmp_path / "lists")))
    lost = sorted((tmp_path / "lists").glob("list_file=*"))[0]
    lost.rename(tmp_path / "aside")
    assert rows_of(ingest_jobs.collect_universe_lists(spark, small_dir, str(tmp_path / "lists"))) == first


def test_refreshed_lists_keep_company_ids(spark):
    lines = [("Medical.csv", ["Medical", "C", "B", "C"]), ("Retail.csv", ["Retail", "R"])]
    stored = spark.createDataFrame(
        [(i, 7, name, n + 1, t) for i, (name, all_) in enumerate(lines) for n, t in enumerate(all_)]
        + [(9, 6, "Medical.csv", 2, "OLD")],
        "line_id long, snapshot_id long, list_file string, line_no int, line string")
    fresh = spark.createDataFrame([("Medical.csv", t) for t in ("Z", "C", "A")] + [("Autos.csv", "Q")],
                                  "list_file string, ticker string")
    got = {(r[0], r[1]): (r[2], r[3]) for r in universe.refresh_lists(stored, fresh).collect()}
    assert got == {("Medical", "C"): (1, "kept"), ("Medical", "B"): (2, "gone"), ("Medical", "A"): (4, "new"),
                   ("Medical", "Z"): (5, "new"), ("Retail", "R"): (1, "kept"), ("Autos", "Q"): (1, "new")}


def test_screen_and_ledger_files(spark, small_dir, duck, sf_dir, tmp_path):
    screen = screening_jobs.export_screen(spark, small_dir, str(tmp_path / "screen"))
    head, *lines = _csv(tmp_path / "screen")
    assert head == screen.columns
    assert [x[2] for x in lines] == [r["ticker"] for r in screen.orderBy("position").collect()]

    trades = screening_jobs.recommend_trades(spark, small_dir, str(tmp_path / "ledger"))
    _, *lines = _csv(tmp_path / "ledger")
    assert len(lines) == trades.count() + 2 and lines[-2][0] == ledgers.FOOTER_LABEL

    again = screening_jobs.revalue_ledgers(spark, sf_dir, str(tmp_path / "ledgers"))
    assert_same(again, duck, ledgers.REVALUE_LEDGERS_SQL)
    name = again.first()["ledger_file"]
    lines = [x for x in _csv(tmp_path / "ledgers" / f"ledger_file={name}") if x[0] != "action"]
    assert len(lines) == again.filter(again.ledger_file == name).count() + 2
    assert lines[-2][0] == ledgers.FOOTER_LABEL and lines[-1][0].endswith("%")
