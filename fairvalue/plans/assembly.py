"""Panel assembly job: ticker lists, statements and bars into the panel.

:class:`Assembly` wires the operators into one lazy plan per output; every
stage is a DataFrame, so a query that needs only the coverage check never
builds item maps, and Catalyst prunes the columns each scan reads.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fairvalue.operators import bars as B
from fairvalue.operators import panel as P
from fairvalue.operators import statements as S
from fairvalue.session import deal, store
from fairvalue.sources.tables import read_table
from fairvalue.sources.universe import read_universe_lists


@dataclass
class Assembly:
    """All assembly stages over given raw inputs (DataFrames)."""

    statement_lines: DataFrame
    weekly_bars: DataFrame
    universe_lists: DataFrame | None = None
    price_mode: str = "stride"

    @classmethod
    def from_tables(cls, spark: SparkSession, root: str, price_mode: str = "stride") -> "Assembly":
        return cls(read_table(spark, root, "statement_lines"),
                   read_table(spark, root, "weekly_bars"),
                   read_table(spark, root, "universe_lists"), price_mode)

    @cached_property
    def latest(self) -> DataFrame:
        # Read three times downstream (dates, items, status): materialise once.
        return store(S.latest_statement_values(self.statement_lines))

    @cached_property
    def off_cycle(self) -> DataFrame:
        # Small, one row per report, and read by every stage below, as are the next ones:
        # stored, each stage sorts for itself only, and a task holds few sorts at a time.
        return store(S.drop_off_cycle_reports(self.latest))

    @cached_property
    def clean_bars(self) -> DataFrame:
        return B.clean_weekly_bars(self.weekly_bars)

    @cached_property
    def span_bars(self) -> DataFrame:
        return store(B.bars_in_report_span(self.off_cycle, self.clean_bars))

    @cached_property
    def coverage(self) -> DataFrame:
        return store(B.check_price_coverage(self.off_cycle, self.span_bars))

    @cached_property
    def samples(self) -> DataFrame:
        return B.sample_bars(self.span_bars)

    @cached_property
    def priced(self) -> DataFrame:
        if self.price_mode == "nearest":
            return store(B.attach_report_prices_nearest(self.off_cycle, self.coverage, self.clean_bars))
        if self.price_mode != "stride":
            raise ValueError(f"unknown price mode {self.price_mode!r}")
        return store(B.attach_report_prices(self.off_cycle, self.coverage, self.span_bars))

    @cached_property
    def items(self) -> DataFrame:
        return S.report_items(self.latest, self.off_cycle)

    @cached_property
    def lists(self) -> DataFrame:
        if self.universe_lists is None:
            raise ValueError("universe lists are needed for the panel")
        return read_universe_lists(self.universe_lists)

    @cached_property
    def status(self) -> DataFrame:
        return store(P.ticker_status(self.latest, self.coverage, self.priced))

    @cached_property
    def unstored_panel(self) -> DataFrame:
        return P.build_panel(self.lists, self.priced, self.items, self.status)

    @cached_property
    def panel(self) -> DataFrame:
        # Every later step works through the item maps, as many rows at a time as there are files.
        return store(deal(self.unstored_panel, "ticker", "report_date"))

    @cached_property
    def rejections(self) -> DataFrame:
        return P.panel_rejections(self.lists, self.status)

    def quality(self) -> DataFrame:
        return P.universe_quality_report(self.lists, self.status, self.panel)


def write_panel(panel: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Panel as Parquet partitioned by universe (partition pruning per sector).

    Dynamic partition overwrite replaces only the universes being written.
    Adaptive execution splits the rows of a universe too large for one task.
    """
    (panel.hint("rebalance", F.col("universe")).write.mode(mode)
     .option("partitionOverwriteMode", "dynamic").partitionBy("universe").parquet(path))


def read_panel(spark: SparkSession, path: str) -> DataFrame:
    """A panel stored by :func:`write_panel`."""
    return spark.read.schema(P.PANEL_SCHEMA).parquet(path).select(*P.PANEL_COLUMNS)


def write_rejections(rejections: DataFrame, path: str) -> None:
    rejections.write.mode("overwrite").partitionBy("universe").parquet(path)


def write_quarantine(statement_lines: DataFrame, path: str) -> DataFrame:
    """Write rejected statement rows and return the count per reason."""
    rejected = S.validate_statement_lines(statement_lines)
    rejected.write.mode("overwrite").parquet(path)
    return S.reject_counts(statement_lines.sparkSession.read.schema(rejected.schema).parquet(path))


LEGACY_PARTITIONS = "snapshot_id bigint, universe string"


def write_legacy_panel(panel: DataFrame, path: str) -> None:
    """One flat CSV per snapshot and universe: key, price and one column per item (-1 if missing).

    Items differ between universes, so each file has its own header, the first
    of its lines. Every field is quoted, which keeps labels as they are; they may
    not hold line breaks. A large file is a folder of parts, to be read in order.
    """
    flat = P.legacy_panel_export(panel)

    def line(fields):
        quoted = F.transform(fields, lambda f: F.concat(F.lit('"'), F.replace(f, F.lit('"'), F.lit('""')), F.lit('"')))
        return F.concat_ws(",", quoted).alias("line")

    names = P.universe_items(panel).groupBy(*P.UNIVERSE).agg(F.array_sort(F.collect_list("item")).alias("names"))
    universes = panel.select(*P.UNIVERSE).distinct().join(names, P.UNIVERSE, "left")
    header = universes.select(*P.UNIVERSE, F.lit("").alias("legacy_key"), line(F.concat(
        F.array(F.lit("Ticker"), F.lit("Stock_Price")), F.coalesce("names", F.array().cast("array<string>")))))
    rows = flat.select(*P.UNIVERSE, "legacy_key", line(F.concat(
        F.array("legacy_key", F.col("stock_price").cast("string")),
        F.map_values("items").cast("array<string>"))))
    order = [*P.UNIVERSE, "legacy_key"]
    # Stored, as dealing rows out by range reads them twice: lines are made only once.
    (store(header.unionByName(rows)).repartitionByRange(*order).sortWithinPartitions(*order)
     .drop("legacy_key").write.partitionBy(*P.UNIVERSE).text(path))


def read_legacy_panel(spark: SparkSession, path: str, universe: str | None = None) -> DataFrame:
    """Panel rows from the files of :func:`write_legacy_panel`; -1 means missing.

    With ``universe`` only the files of that universe are read.
    """
    lines = spark.read.schema(f"value string, {LEGACY_PARTITIONS}").text(path)
    if universe is not None:
        lines = lines.filter(F.col("universe") == universe)
    is_header = F.col("value").startswith('"Ticker",')
    quoted = F.regexp_extract_all("value", F.lit('"((?:[^"]|"")*+)"'), 1)
    # One header per file, of a few hundred labels. Only labels can hold quotes and commas.
    headers = lines.filter(is_header).select(*P.UNIVERSE, F.transform(
        quoted, lambda f: F.replace(f, F.lit('""'), F.lit('"'))).alias("f")).select(
        *P.UNIVERSE, F.expr("slice(f, 3, size(f))").alias("names"))
    rows = lines.filter(~is_header).select(*P.UNIVERSE, F.split(F.replace("value", F.lit('"')), ",").alias("f")).join(
        F.broadcast(headers), P.UNIVERSE)
    items = F.map_from_arrays("names", F.expr("slice(f, 3, size(f))").cast("array<double>"))
    key = F.split(F.col("f")[0], r"\.")
    return rows.select(
        *P.UNIVERSE, key[0].cast("bigint").alias("company_id"), key[1].cast("int").alias("report_seq"),
        F.col("f")[1].cast("double").alias("price"), F.map_filter(items, lambda _, v: v != -1).alias("items"))


def refresh_panel(stored_panel: DataFrame, stored_rejections: DataFrame | None,
                  statement_lines: DataFrame, weekly_bars: DataFrame, universe_lists: DataFrame,
                  changed_tickers: DataFrame) -> tuple[DataFrame, DataFrame | None]:
    """Rebuild only the companies whose inputs changed and merge them in.

    ``changed_tickers`` holds the tickers with new statement or bar rows.
    Their statements and bars are selected with a semi join (only their rows
    are read and shuffled), the assembly runs on them alone, and the result
    replaces their rows in the stored panel: companies that now fail a check
    disappear, others are untouched. Rejections are updated the same way.
    Running the refresh again with the same inputs changes nothing.
    """
    changed = changed_tickers.select("ticker").distinct()
    asm = Assembly(statement_lines.join(changed, "ticker", "left_semi"),
                   weekly_bars.join(changed, "ticker", "left_semi"), universe_lists)
    rebuilt = asm.panel
    panel = stored_panel.join(changed, "ticker", "left_anti").unionByName(
        rebuilt).select(*stored_panel.columns)
    rejections = None
    if stored_rejections is not None:
        fresh = asm.rejections.join(changed, "ticker", "left_semi")
        rejections = stored_rejections.join(changed, "ticker", "left_anti").unionByName(
            fresh).select(*stored_rejections.columns)
    return panel, rejections


def changed_tickers(new_statement_lines: DataFrame, new_weekly_bars: DataFrame) -> DataFrame:
    """Tickers with any new statement or bar row."""
    return new_statement_lines.select("ticker").unionByName(
        new_weekly_bars.select("ticker")).distinct()
