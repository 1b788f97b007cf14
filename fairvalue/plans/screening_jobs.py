"""Screening, trading and ledger queries over a data folder, as (spark, root) jobs.

Jobs that write files take their path as ``out``, a new one in the shared
scratch folder if left out.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fairvalue.operators import evaluation, quotes, screen, trading
from fairvalue.session import scratch_path, store
from fairvalue.sources import ledgers
from fairvalue.sources.tables import read_table


def _pred(spark, root):
    return read_table(spark, root, "predicted_prices")


def _quotes(spark, root):
    return read_table(spark, root, "daily_quotes")


def coerce_prices(spark: SparkSession, root: str) -> DataFrame:
    return screen.coerce_prices(_pred(spark, root))


def screen_metrics(spark: SparkSession, root: str) -> DataFrame:
    return screen.screen_metrics(_pred(spark, root))


def price_ceiling(spark: SparkSession, root: str) -> DataFrame:
    return screen.price_ceiling(_pred(spark, root))


def top_n_screen(spark: SparkSession, root: str) -> DataFrame:
    return screen.top_n_screen(_pred(spark, root))


def top_longs(spark: SparkSession, root: str) -> DataFrame:
    return screen.top_longs(_pred(spark, root))


def top_shorts(spark: SparkSession, root: str) -> DataFrame:
    return screen.top_shorts(_pred(spark, root))


DEFAULT_QUERY = " qzv"


def find_ticker(spark: SparkSession, root: str, query: str = DEFAULT_QUERY) -> DataFrame:
    return screen.find_ticker(_pred(spark, root), query)


def ticker_rank(spark: SparkSession, root: str, query: str = DEFAULT_QUERY) -> DataFrame:
    return screen.ticker_rank(_pred(spark, root), query)


def export_screen(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write the whole screen as one CSV file; returns its rows."""
    rows = store(screen.export_screen(_pred(spark, root)))
    screen.write_screen(rows, out or scratch_path(spark, "screen"))
    return rows


def ratio_error(spark: SparkSession, root: str) -> DataFrame:
    return evaluation.ratio_error(_pred(spark, root))


def current_quotes(spark: SparkSession, root: str) -> DataFrame:
    return quotes.current_quotes(_quotes(spark, root))


def latest_profiles(spark: SparkSession, root: str) -> DataFrame:
    return quotes.latest_profiles(read_table(spark, root, "company_profiles"))


def trade_signals(spark: SparkSession, root: str) -> DataFrame:
    return trading.trade_signals(_pred(spark, root))


def size_positions(spark: SparkSession, root: str) -> DataFrame:
    return trading.size_positions(_pred(spark, root))


def position_pnl(spark: SparkSession, root: str) -> DataFrame:
    return trading.position_pnl(_pred(spark, root), _quotes(spark, root))


def running_pnl(spark: SparkSession, root: str) -> DataFrame:
    return trading.running_pnl(_pred(spark, root), _quotes(spark, root))


def backtest_summary(spark: SparkSession, root: str) -> DataFrame:
    return trading.backtest_summary(_pred(spark, root), _quotes(spark, root))


def tune_strategy(spark: SparkSession, root: str) -> DataFrame:
    return trading.tune_strategy(_pred(spark, root), _quotes(spark, root))


def recommend_trades(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write the recommended trades as a ledger with their mean profit; returns the trades."""
    rows = store(trading.recommend_trades(_pred(spark, root), _quotes(spark, root)))
    trading.write_ledger(rows, out or scratch_path(spark, "ledger"))
    return rows


def parse_trade_ledgers(spark: SparkSession, root: str) -> DataFrame:
    return ledgers.parse_trade_ledgers(read_table(spark, root, "trade_ledgers"))


def ledger_returns(spark: SparkSession, root: str) -> DataFrame:
    return ledgers.ledger_returns(read_table(spark, root, "trade_ledgers"))


def revalue_ledgers(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Reprice all stored recommendations at the current quotes and write every ledger anew."""
    rows = store(ledgers.revalue(read_table(spark, root, "trade_ledgers"), current_quotes(spark, root)))
    ledgers.write_revalued(rows, out or scratch_path(spark, "revalued-ledgers"))
    return rows
