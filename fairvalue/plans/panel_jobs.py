"""Assembly and preparation queries over a data folder.

Each function takes (spark, root) where ``root`` holds the raw tables, and
returns a DataFrame. Jobs with stored results take the folder for them as
``out`` (a new one in the shared scratch folder if left out) and return the rows
as stored. Preparation queries use the default run settings
(column threshold 0.590001, row threshold 0.484, nlarge 10) for every
universe.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fairvalue.operators import bars as B
from fairvalue.operators import panel as P
from fairvalue.operators import prepare as PR
from fairvalue.operators import splits as SP
from fairvalue.operators import statements as S
from fairvalue.operators.quotes import (CURRENT_QUOTES_SQL, LATEST_PROFILES_SQL, current_quotes,
                                        latest_profiles)
from fairvalue.plans import assembly as A
from fairvalue.plans.assembly import Assembly
from fairvalue.session import scratch_path
from fairvalue.sources.tables import read_table
from fairvalue.sources.universe import READ_UNIVERSE_LISTS_SQL

log = logging.getLogger(__name__)

UNIVERSE = PR.UNIVERSE


def _asm(spark: SparkSession, root: str, price_mode: str = "stride") -> Assembly:
    return Assembly.from_tables(spark, root, price_mode)


def _quarantine(lines: DataFrame, path: str) -> None:
    for r in A.write_quarantine(lines, path).collect():
        log.info("%s statement rows rejected: %s", r["rows"], r["reason"])


def validate_statement_lines(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write the statement rows that cannot be used to a quarantine table; log how many, by reason."""
    out = out or scratch_path(spark, "quarantine")
    lines = read_table(spark, root, "statement_lines")
    _quarantine(lines, out)
    return spark.read.schema(S.validate_statement_lines(lines).schema).parquet(out)


def latest_statement_values(spark: SparkSession, root: str) -> DataFrame:
    return S.latest_statement_values(read_table(spark, root, "statement_lines"))


def restatement_report(spark: SparkSession, root: str) -> DataFrame:
    return S.restatement_report(read_table(spark, root, "statement_lines"))


def approx_item_coverage(spark: SparkSession, root: str) -> DataFrame:
    return S.approx_item_coverage(read_table(spark, root, "statement_lines"))


def clean_weekly_bars(spark: SparkSession, root: str) -> DataFrame:
    return _asm(spark, root).clean_bars


def drop_off_cycle_reports(spark: SparkSession, root: str) -> DataFrame:
    return _asm(spark, root).off_cycle


def bars_in_report_span(spark: SparkSession, root: str) -> DataFrame:
    return _asm(spark, root).span_bars


def check_price_coverage(spark: SparkSession, root: str) -> DataFrame:
    return _asm(spark, root).coverage


def sample_bars(spark: SparkSession, root: str) -> DataFrame:
    return _asm(spark, root).samples


def attach_report_prices(spark: SparkSession, root: str) -> DataFrame:
    return _asm(spark, root).priced


def attach_report_prices_nearest(spark: SparkSession, root: str) -> DataFrame:
    return _asm(spark, root, "nearest").priced


def report_items(spark: SparkSession, root: str) -> DataFrame:
    return _asm(spark, root).items


def build_panel(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write the tables ``panel``, ``rejections`` (with reasons) and ``quarantine``; returns the panel."""
    out = out or scratch_path(spark, "panel")
    asm = _asm(spark, root)
    _quarantine(asm.statement_lines, f"{out}/quarantine")
    A.write_panel(asm.unstored_panel, f"{out}/panel")
    A.write_rejections(asm.rejections, f"{out}/rejections")
    return A.read_panel(spark, f"{out}/panel")


def panel_rejections(spark: SparkSession, root: str) -> DataFrame:
    return _asm(spark, root).rejections


def legacy_panel_export(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write the panel as flat files, one per universe; returns their rows."""
    panel = _asm(spark, root).panel
    A.write_legacy_panel(panel, out or scratch_path(spark, "legacy-panel"))
    return P.legacy_panel_export(panel)


def read_legacy_panel(spark: SparkSession, root: str) -> DataFrame:
    """The panel after a round through its flat files, in which -1 stands for a missing item."""
    path = scratch_path(spark, "legacy-panel")
    A.write_legacy_panel(_asm(spark, root).panel, path)
    return A.read_legacy_panel(spark, path)


def universe_quality_report(spark: SparkSession, root: str) -> DataFrame:
    return _asm(spark, root).quality()


def approx_price_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return P.approx_price_quantiles(_asm(spark, root).panel)


def default_preparation(spark: SparkSession, root: str, params: dict | None = None,
                        imputer: str = "price") -> PR.Preparation:
    panel = PR.with_params(_asm(spark, root).panel, UNIVERSE, params or {})
    return PR.Preparation(panel, UNIVERSE, imputer)


def missing_profile(spark: SparkSession, root: str) -> DataFrame:
    return PR.missing_profile(_asm(spark, root).panel, UNIVERSE)


def drop_sparse_columns(spark: SparkSession, root: str) -> DataFrame:
    return default_preparation(spark, root).columns


def drop_sparse_rows(spark: SparkSession, root: str) -> DataFrame:
    return default_preparation(spark, root).row_flags.select(
        *UNIVERSE, "company_id", "report_seq", "missing_items", "width", "kept")


def fit_price_imputer(spark: SparkSession, root: str) -> DataFrame:
    return default_preparation(spark, root).imputer_fit


def _filled_columns(df: DataFrame) -> DataFrame:
    return df.select(*UNIVERSE, "company_id", "report_seq", "price", "values")


def impute_by_price(spark: SparkSession, root: str) -> DataFrame:
    return _filled_columns(default_preparation(spark, root).filled)


def impute_by_peer_median(spark: SparkSession, root: str) -> DataFrame:
    return _filled_columns(default_preparation(spark, root, imputer="median").filled)


def price_correlations(spark: SparkSession, root: str) -> DataFrame:
    return default_preparation(spark, root).correlations


def select_features(spark: SparkSession, root: str) -> DataFrame:
    return default_preparation(spark, root).selected


def normalize_rows(spark: SparkSession, root: str) -> DataFrame:
    return default_preparation(spark, root).normalized.select(
        *UNIVERSE, "company_id", "report_seq", "price", "features")


def prepare_training_sets(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write the training and test rows (``sets``) and what was fitted to prepare them.

    ``coefficients`` holds the line on price of every kept item of a universe,
    ``features`` its chosen items in the order of the feature vector.
    """
    out = out or scratch_path(spark, "training-sets")
    prep = default_preparation(spark, root)
    SP.restrict_to_trained(prep.normalized, UNIVERSE).select(
        *UNIVERSE, "company_id", "report_seq", "price", "features", "split").write.mode(
        "overwrite").partitionBy("split").parquet(f"{out}/sets")
    prep.imputer_fit.write.mode("overwrite").parquet(f"{out}/coefficients")
    prep.selected.write.mode("overwrite").parquet(f"{out}/features")
    return spark.read.schema("snapshot_id bigint, universe string, company_id bigint, report_seq int, price double, "
                             "features array<double>, split string").parquet(f"{out}/sets")


def latest_report(spark: SparkSession, root: str) -> DataFrame:
    return SP.latest_report(default_preparation(spark, root).rows, UNIVERSE).select(
        *UNIVERSE, "company_id", "report_seq", "report_date", "price")


def drop_first_report_only(spark: SparkSession, root: str) -> DataFrame:
    return SP.drop_first_report_only(default_preparation(spark, root).rows, UNIVERSE)


def _split_columns(df: DataFrame) -> DataFrame:
    return df.select(*UNIVERSE, "company_id", "report_seq", "split")


def holdout_split(spark: SparkSession, root: str) -> DataFrame:
    return _split_columns(SP.holdout_split(default_preparation(spark, root).rows, UNIVERSE))


def restrict_to_trained(spark: SparkSession, root: str) -> DataFrame:
    return _split_columns(SP.restrict_to_trained(default_preparation(spark, root).rows, UNIVERSE))


def holdout_split_prior_year(spark: SparkSession, root: str) -> DataFrame:
    return _split_columns(SP.holdout_split_prior_year(default_preparation(spark, root).rows,
                                                      UNIVERSE))


def entry_exit_pairs(spark: SparkSession, root: str) -> DataFrame:
    split = SP.restrict_to_trained(default_preparation(spark, root).rows, UNIVERSE)
    return SP.entry_exit_pairs(split, UNIVERSE)


def attach_quotes_to(latest: DataFrame, quotes: DataFrame, profiles: DataFrame) -> DataFrame:
    """Newest report per company with its current price (inner) and name (left)."""
    cq = current_quotes(quotes).select("ticker", "current_price")
    names = latest_profiles(profiles).select("ticker", "name")
    return latest.join(cq, "ticker").join(names, "ticker", "left").select(
        *UNIVERSE, "company_id", "ticker", F.col("price").alias("report_price"),
        "current_price", "name")


def attach_quotes(spark: SparkSession, root: str) -> DataFrame:
    latest = SP.latest_report(default_preparation(spark, root).rows, UNIVERSE)
    return attach_quotes_to(latest, read_table(spark, root, "daily_quotes"),
                            read_table(spark, root, "company_profiles"))


# Reference SQL (DuckDB) for the assembled panel and its preparation.
CHAIN_SQL = B.chain_sql(S.DROP_OFF_CYCLE_REPORTS_SQL)
BUILD_PANEL_SQL = P.build_panel_sql(READ_UNIVERSE_LISTS_SQL, S.LATEST_STATEMENT_VALUES_SQL,
                                    CHAIN_SQL["coverage"], CHAIN_SQL["attach"], S.REPORT_ITEMS_SQL)
PREPARATION_SQL = PR.preparation_sql(BUILD_PANEL_SQL)
ATTACH_QUOTES_SQL = f"""
WITH lr AS ({PREPARATION_SQL['latest_report']}),
pt AS (SELECT DISTINCT snapshot_id, universe, company_id, ticker FROM ({BUILD_PANEL_SQL})),
cq AS ({CURRENT_QUOTES_SQL}),
pf AS ({LATEST_PROFILES_SQL})
SELECT lr.snapshot_id, lr.universe, lr.company_id, pt.ticker, lr.price AS report_price,
       cq.current_price, pf.name
FROM lr JOIN pt USING (snapshot_id, universe, company_id) JOIN cq USING (ticker)
LEFT JOIN pf USING (ticker)
"""
