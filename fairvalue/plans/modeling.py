"""Fitting, scoring and backtesting jobs driven by tuned strategy settings.

A *run* is one (config_id, snapshot_id, universe): the panel of a universe
prepared with a configuration's settings. All runs of a batch are prepared
together (the panel is joined to the small settings table, which does not
grow with the data), each family's runs are fitted in one distributed job,
and totals come from grouped aggregates.
"""

from __future__ import annotations

import json
import logging
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from typing import Any

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fairvalue.ml.fit import fit_predict, longest_first, unused_params
from fairvalue.ml.store import fit_models, predict
from fairvalue.operators import prepare as PR
from fairvalue.operators import splits as SP
from fairvalue.operators import trading as TRD
from fairvalue.operators.evaluation import ratio_error_agg
from fairvalue.operators.fitted import FittedPreparation
from fairvalue.operators.quotes import current_quotes, latest_profiles
from fairvalue.plans.assembly import Assembly
from fairvalue.session import freeze, scratch_path, store
from fairvalue.sources.tables import read_table

log = logging.getLogger(__name__)

RUN = ["config_id", "snapshot_id", "universe"]
ROW = ["company_id", "report_seq"]
FAILED_SCORE = 100.0


def read_configs(spark: SparkSession, root: str) -> DataFrame:
    """Tuned settings with preparation parameters as typed columns."""
    c = read_table(spark, root, "strategy_configs")
    def j(key):
        return F.get_json_object("prep_params", f"$.{key}")
    return c.select(
        "config_id", "universe", "family",
        j("miss_data_column_allowed").cast("double").alias("col_allowed"),
        j("miss_data_row_allowed").cast("double").alias("row_allowed"),
        j("nlarge").cast("int").alias("nlarge"),
        "prep_params", "model_params", "price_discount", "allow_short", "created_at")


def latest_config_per_family(configs: DataFrame, family: str) -> DataFrame:
    """The newest configuration of a family for each universe."""
    fam = configs.filter(F.col("family") == family)
    w = Window.partitionBy("universe").orderBy(F.col("created_at").desc(),
                                               F.col("config_id").desc())
    return fam.withColumn("_r", F.row_number().over(w)).filter("_r = 1").drop("_r")


def at_once(fit: Callable[[str], Any], families: list[str]) -> list:
    """Results of ``fit`` for each family. Their jobs run side by side: while the last long tasks of one
    family run, others use the free cores."""
    with ThreadPoolExecutor(max(1, len(families))) as pool:
        return list(pool.map(fit, families))


class Runs:
    """Prepared rows of many configurations, fitted family by family."""

    def __init__(self, spark: SparkSession, root: str, configs: DataFrame,
                 assembly: Assembly | None = None, years: DataFrame | None = None):
        """``years`` (snapshot_id, universe, year) splits each run by year, with only earlier reports in it."""
        self.spark = spark
        self.root = root
        self.asm = assembly or Assembly.from_tables(spark, root)
        # The settings table is small and fixed in size: broadcast it.
        cfg = configs.select("config_id", "universe", "family", "col_allowed", "row_allowed",
                             "nlarge", "model_params", "price_discount", "allow_short")
        panel = self.asm.panel.join(F.broadcast(cfg), "universe")
        if years is not None:
            panel = panel.join(F.broadcast(years), ["snapshot_id", "universe"]).filter(F.year("report_date") < F.col("year"))
        self.prep = PR.Preparation(panel, RUN if years is None else [*RUN, "year"], on_empty_item="flag")
        self.configs = cfg

    def normalized(self) -> DataFrame:
        return self.prep.normalized

    def with_run_info(self, df: DataFrame) -> DataFrame:
        info = self.configs.select("config_id", "family", "model_params", "price_discount",
                                   "allow_short")
        return df.join(F.broadcast(info), "config_id")

    def latest_split(self) -> DataFrame:
        """Prepared rows with the latest-period split (train/test), frozen:
        every family's fit and every backtest reads it."""
        split = SP.restrict_to_trained(self.prep.normalized, RUN)
        return freeze(self.with_run_info(split.select(
            *RUN, *ROW, "ticker", "report_date", "price", "features", "split")))

    def store_models(self, data: DataFrame, out: str) -> DataFrame:
        """Fit every run on its rows with ``fit_row``, and write the tables ``models`` and ``preparation``.

        Returns the stored models. The features of a run's preparation are in the order of its model's.
        """
        FittedPreparation.of(self.prep).save(f"{out}/preparation")
        families = longest_first(r[0] for r in data.select("family").distinct().collect())

        def write(family: str) -> None:
            (fit_models(data.filter(F.col("family") == family), self.prep.keys, ROW, family)
             .withColumn("family", F.lit(family)).write.mode("overwrite").parquet(f"{out}/models/{family}"))

        at_once(write, families)
        return read_models(self.spark, out, families)

    def fit(self, data: DataFrame, families: list[str] | None = None) -> DataFrame:
        """Predictions of score rows, each run by its own family's model."""
        if families is None:
            families = longest_first(r[0] for r in data.select("family").distinct().collect())
        for fam in families:
            for r in data.filter(F.col("family") == fam).select("config_id", "model_params").distinct().collect():
                extra = unused_params(fam, json.loads(r["model_params"] or "{}"))
                if extra:
                    log.warning("config %s (%s): settings without counterpart: %s",
                                r["config_id"], fam, ", ".join(extra))
        parts = at_once(lambda fam: freeze(fit_predict(data.filter(F.col("family") == fam), RUN, ROW, fam)), families)
        if not parts:
            schema = "config_id bigint, snapshot_id bigint, universe string, company_id bigint, " \
                     "report_seq int, prediction double"
            return self.spark.createDataFrame([], schema)
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out


MODEL_COLUMNS = "part int, weight bigint, weights array<double>, intercept double, model binary, family string"


def read_models(spark: SparkSession, out: str, families: list[str]) -> DataFrame:
    """Stored models of some families; without any, an empty table."""
    if not families:
        return spark.createDataFrame([], f"config_id bigint, snapshot_id bigint, universe string, {MODEL_COLUMNS}")
    return spark.read.parquet(*(f"{out}/models/{family}" for family in families))


PRICE_COLUMNS = ["snapshot_id", "universe", "company_id", "report_seq", "price", "prediction"]


def family_prices(spark: SparkSession, root: str, family: str) -> DataFrame:
    """Test-row predictions of one family, one configuration per universe."""
    configs = latest_config_per_family(read_configs(spark, root), family)
    runs = Runs(spark, root, configs)
    data = runs.latest_split().withColumn("fit_row", F.col("split") == "train").withColumn(
        "score_row", F.col("split") == "test")
    pred = runs.fit(data, [family])
    return data.filter("score_row").select(*RUN, *ROW, "price").join(
        pred, [*RUN, *ROW]).select(*PRICE_COLUMNS)


def bayesian_ridge_prices(spark, root):
    return family_prices(spark, root, "bayesian_ridge")


def elastic_net_prices(spark, root):
    return family_prices(spark, root, "elastic_net")


def random_forest_prices(spark, root):
    return family_prices(spark, root, "random_forest")


def column_boosting_prices(spark, root):
    return family_prices(spark, root, "column_boosting")


def gradient_boosting_prices(spark, root):
    return family_prices(spark, root, "gradient_boosting")


def row_boosting_prices(spark, root):
    return family_prices(spark, root, "row_boosting")


def neural_net_prices(spark, root):
    return family_prices(spark, root, "neural_net")


def _selected_configs(spark, root, config_ids=None) -> DataFrame:
    cfg = read_configs(spark, root)
    if config_ids is not None:
        cfg = cfg.filter(F.col("config_id").isin(list(config_ids)))
    return cfg


def evaluate_runs(runs: Runs, data: DataFrame, pred: DataFrame) -> DataFrame:
    """Per config: train/test counts, test ratio error, failure flag."""
    counts = data.groupBy("config_id").agg(
        F.count_if(F.col("split") == "train").alias("n_train"),
        F.count_if(F.col("split") == "test").alias("n_test"))
    scored = data.filter(F.col("split") == "test").select(*RUN, *ROW, "price").join(
        pred, [*RUN, *ROW])
    err = scored.groupBy("config_id").agg(*ratio_error_agg("prediction", "price")[::2])
    # Configurations whose universe has panel rows get a row even when
    # preparation left nothing to fit.
    universes = runs.asm.panel.select("universe").distinct()
    cfg = runs.configs.join(universes, "universe", "left_semi").select("config_id")
    failed_cfg = runs.prep.failed_runs.select("config_id").distinct().withColumn("_f", F.lit(True))
    out = cfg.join(counts, "config_id", "left").join(err, "config_id", "left").join(
        failed_cfg, "config_id", "left")
    n_train = F.coalesce("n_train", F.lit(0)).cast("bigint")
    failed = F.coalesce("_f", F.lit(False)) | (n_train == 0)
    return out.select(
        "config_id", n_train.alias("n_train"),
        F.coalesce("n_test", F.lit(0)).cast("bigint").alias("n_test"),
        F.when(failed, F.lit(FAILED_SCORE)).otherwise(F.col("ratio_error")).alias("ratio_error"),
        F.coalesce("non_positive", F.lit(0)).cast("bigint").alias("non_positive"),
        failed.alias("failed"))


def fit_and_evaluate(spark: SparkSession, root: str, config_ids=None, out: str | None = None) -> DataFrame:
    """Fit each configuration, store its model and preparation under ``out``, and score the held-out
    reports from the stored models."""
    out = out or scratch_path(spark, "models")
    runs = Runs(spark, root, _selected_configs(spark, root, config_ids))
    data = runs.latest_split().withColumn("fit_row", F.col("split") == "train")
    models = runs.store_models(data, out)
    return evaluate_runs(runs, data, freeze(predict(models, data.filter("split = 'test'"), RUN, ROW)))


def _entry_rows(split: DataFrame) -> DataFrame:
    """Entry (newest train row) and exit of each tested company."""
    return SP.entry_exit_pairs(split, RUN)


def backtest_totals(entries: DataFrame, pred: DataFrame, info: DataFrame) -> DataFrame:
    """Paper-trade each entry at its predicted price; totals per config."""
    j = entries.join(pred.select(*RUN, F.col("company_id"),
                                 F.col("report_seq").alias("entry_seq"), "prediction"),
                     [*RUN, "company_id", "entry_seq"], "left").join(
        F.broadcast(info), "config_id")
    p, y = F.col("entry_price"), F.col("prediction")
    sig = TRD.signal_expr(p, y, F.col("price_discount"), F.col("allow_short"))
    shares = TRD.shares_expr(p)
    rows = j.select(
        "config_id", (shares * p).alias("invested"),
        (sig.isin("long", "short") & TRD.is_trade_expr(sig, p)).alias("is_trade"),
        TRD.pnl_expr(sig, shares, shares * p, F.col("exit_price")).alias("pnl"))
    out = TRD.summarize(rows, F.count(F.lit(1)), ["config_id"])
    return out.select("config_id", "available", "trades", "invested", "profit", "return",
                      "gated")


def _backtest_configs(runs: Runs) -> DataFrame:
    return runs.configs.select("config_id", "price_discount", "allow_short")


def backtests(spark: SparkSession, root: str, config_ids=None
              ) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Latest and prior-year backtests and held-out errors from one fit per configuration.

    The model is fitted on the latest-period training rows; it scores the
    entry rows of both periods (it has seen the prior-year exit prices, as
    the original workflow does).
    """
    runs = Runs(spark, root, _selected_configs(spark, root, config_ids))
    latest = runs.latest_split()
    latest_entries = _entry_rows(latest)
    prior = SP.holdout_split_prior_year(runs.prep.normalized, RUN).select(
        *RUN, *ROW, "price", "split")
    prior_entries = _entry_rows(prior)
    wanted = latest_entries.select(*RUN, "company_id", F.col("entry_seq").alias("report_seq")
                                   ).unionByName(prior_entries.select(
                                       *RUN, "company_id", F.col("entry_seq").alias("report_seq"))
                                   ).distinct().withColumn("score_row", F.lit(True))
    data = latest.join(wanted, [*RUN, *ROW], "left").select(
        "*", (F.col("split") == "train").alias("fit_row")).withColumn(
        "score_row", F.coalesce("score_row", F.col("split") == "test"))
    # A prior-year entry is an older training row of a company with at least
    # three surviving reports, so it is part of the latest split as well.
    pred = freeze(runs.fit(data))
    info = _backtest_configs(runs)
    return (backtest_totals(latest_entries, pred, info),
            backtest_totals(prior_entries, pred, info),
            evaluate_runs(runs, data, pred))


def backtest_strategy(spark: SparkSession, root: str, config_ids=None,
                      price_mode: str = "stride") -> DataFrame:
    """Totals per configuration of paper trades entered at each tested
    company's newest training report. ``price_mode`` picks how reports are
    priced from weekly bars ("stride" or "nearest")."""
    runs = Runs(spark, root, _selected_configs(spark, root, config_ids),
                Assembly.from_tables(spark, root, price_mode))
    latest = runs.latest_split()
    entries = _entry_rows(latest)
    wanted = entries.select(*RUN, "company_id", F.col("entry_seq").alias("report_seq")
                            ).withColumn("score_row", F.lit(True))
    data = latest.join(wanted, [*RUN, *ROW], "left").select(
        "*", (F.col("split") == "train").alias("fit_row")).withColumn(
        "score_row", F.coalesce("score_row", F.lit(False)))
    pred = freeze(runs.fit(data))
    return backtest_totals(entries, pred, _backtest_configs(runs))


def nearest_price_backtest(spark: SparkSession, root: str, config_ids=None) -> DataFrame:
    """The strategy backtest with every report priced by its nearest weekly
    bar (as-of pricing) instead of the fixed stride, to show how much the
    pricing rule moves returns; columns as in backtest_strategy."""
    return backtest_strategy(spark, root, config_ids, price_mode="nearest")


def backtest_prior_year(spark: SparkSession, root: str, config_ids=None) -> DataFrame:
    return backtests(spark, root, config_ids)[1]


DEFAULT_SCORING = ("Technology", "random_forest")
# The flagship screen ranks the whole market.
FLAGSHIP_SCORING = ("Full_list", "random_forest")


def _default_config_id(spark, root, choice=DEFAULT_SCORING) -> int:
    cfg = read_configs(spark, root)
    u, fam = choice
    row = cfg.filter((F.col("universe") == u) & (F.col("family") == fam)).orderBy(
        F.col("created_at").desc(), F.col("config_id").desc()).select("config_id").first()
    if row is None:
        raise ValueError(f"no configuration for {u} / {fam}")
    return row[0]


def score_latest(spark: SparkSession, root: str, config_id: int | None = None
                 ) -> tuple[DataFrame, DataFrame]:
    """Fit on all prepared rows (in-sample, as the scoring workflow does) and
    price each company's newest row. Returns (predictions, in-sample error)."""
    cid = _default_config_id(spark, root) if config_id is None else config_id
    runs = Runs(spark, root, _selected_configs(spark, root, [cid]))
    data = runs.latest_split().withColumn("fit_row", F.lit(True)).withColumn(
        "score_row", F.lit(True))
    pred = freeze(runs.fit(data))
    scored = data.select(*RUN, *ROW, "ticker", "split", "price").join(pred, [*RUN, *ROW])
    in_sample = scored.agg(*ratio_error_agg("prediction", "price"))
    newest = scored.filter(F.col("split") == "test")
    quotes = current_quotes(read_table(spark, root, "daily_quotes")).select(
        "ticker", "current_price")
    names = latest_profiles(read_table(spark, root, "company_profiles")).select("ticker", "name")
    out = newest.join(quotes, "ticker").join(names, "ticker", "left").select(
        "ticker", "name", "current_price", F.col("prediction").alias("predicted_price"))
    return out, in_sample


def score_latest_reports(spark: SparkSession, root: str, config_id: int | None = None,
                         out: str | None = None) -> DataFrame:
    """Write the predictions file and, beside it, the in-sample error; returns the predictions."""
    out = out or scratch_path(spark, "predictions")
    scored, in_sample = score_latest(spark, root, config_id)
    scored = store(scored)
    write_predictions(scored, f"{out}/predictions")
    in_sample.coalesce(1).write.mode("overwrite").json(f"{out}/in-sample-error")
    return scored


def write_predictions(predictions: DataFrame, path: str) -> None:
    """Predictions file: header, a leading unnamed index, names quoted when
    they hold commas or quotes."""
    from fairvalue.functions.ordering import ordered_scan

    numbered = ordered_scan(predictions, [F.col("ticker").asc()], position="_i")
    out = numbered.select(
        (F.col("_i") - 1).alias(""), F.col("ticker").alias("Ticker"), F.col("name").alias("Name"),
        F.col("current_price").alias("Current Price"),
        F.col("predicted_price").alias("Predicted Price"))
    (out.orderBy("").coalesce(1).write.mode("overwrite").option("header", True)
     .option("quote", '"').option("escape", '"').options(ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False).csv(path))


def most_mispriced(spark: SparkSession, root: str, n: int = 10,
                   config_id: int | None = None) -> DataFrame:
    """The n companies whose modelled price is furthest, in percent, from the
    market price on their latest statements: panel, preparation, fit on all
    rows, scoring of the newest reports, quotes and names, screen ranking."""
    from fairvalue.operators import screen

    if config_id is None:
        config_id = _default_config_id(spark, root, FLAGSHIP_SCORING)
    scored, _ = score_latest(spark, root, config_id)
    rows = scored.select(F.monotonically_increasing_id().alias("row_index"), "ticker", "name",
                         "current_price", "predicted_price")
    metrics = screen.metrics_from_numbers(rows)
    order = screen.screen_order("upside_pct", True)
    top = metrics.orderBy(*order).limit(n)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order))).select(
        "rank", "ticker", "name", "current_price", "predicted_price", "upside_pct",
        "direction", "valuation")
