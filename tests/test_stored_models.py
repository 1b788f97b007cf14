"""Stored models and preparations, and the backtest without hindsight."""

import pickle
from datetime import date

import numpy as np
import pytest
from pyspark.sql import functions as F

from fairvalue.ml.fit import fit_local, fit_predict
from fairvalue.ml.store import fit_models, fit_pieces, predict
from fairvalue.operators.fitted import FittedPreparation, PanelPreparation
from fairvalue.operators.prepare import UNIVERSE, Preparation, with_params
from fairvalue.plans import modeling
from fairvalue.plans.assembly import Assembly
from fairvalue.session import scratch_path, store
from tests.conftest import close, rows_of


@pytest.mark.parametrize("family, params", [
    ("bayesian_ridge", "{}"), ("random_forest", '{"n_estimators": 230, "max_depth": 6}'),
    ("row_boosting", '{"n_estimators": 20}'), ("neural_net", '{"epochs": 5}')])
def test_stored_models_price_as_fitted_ones(spark, family, params):
    noise = F.pmod(F.xxhash64("row_id"), F.lit(1000)) / 1000
    rows = store(spark.range(240).select(F.col("id").alias("row_id"), (F.col("id") % 2).alias("run")).select(
        "*", F.array(noise, F.col("row_id") / 240).alias("features"), (5 + 3 * noise).alias("price"),
        (F.col("row_id") % 5 != 0).alias("fit_row"), (F.col("row_id") % 5 == 0).alias("score_row"), F.lit(params).alias("model_params")))
    models = store(fit_models(rows, ["run"], ["row_id"], family))
    wanted = rows_of(fit_predict(rows, ["run"], ["row_id"], family), ["run", "row_id", "prediction"])
    got = predict(models, rows.filter("score_row"), ["run"], ["row_id"], task_rows=10)
    assert len(wanted) == 48 and close(tuple(rows_of(got, ["run", "row_id", "prediction"])), tuple(wanted))


def test_large_forests_are_stored_in_small_pieces():
    X = np.random.default_rng(1).normal(size=(400, 3))
    y, params = X[:, 0] + X[:, 1] ** 2, {"n_estimators": 30}
    whole = fit_local("random_forest", params, X, y)
    nodes = sum(len(tree.f) for tree in whole.trees)
    assert len(pickle.dumps(whole)) < 24 * nodes
    pieces = list(fit_pieces("random_forest", params, X, y, 0, piece_nodes=nodes // 5))
    assert len(pieces) >= 4 and sum(weight for _, weight in pieces) == 30
    assert max(sum(len(tree.f) for tree in piece.trees) for piece, _ in pieces) < nodes // 4
    mean = sum(piece.predict(X) * weight for piece, weight in pieces) / 30
    assert np.allclose(mean, whole.predict(X), rtol=1e-12)


def test_loaded_preparation_repeats_the_features(spark, small_dir):
    panel = store(with_params(Assembly.from_tables(spark, small_dir).panel, UNIVERSE))
    path = scratch_path(spark, "preparation")
    PanelPreparation().fit(panel).save(path)
    again = FittedPreparation.load(spark, path).transform(panel.drop("row_allowed", "col_allowed", "nlarge"))
    columns = [*UNIVERSE, "company_id", "report_seq", "features"]
    wanted = rows_of(Preparation(panel, UNIVERSE, on_empty_item="flag").normalized, columns)
    assert wanted and close(tuple(rows_of(again, columns)), tuple(wanted))


def test_later_data_does_not_change_a_year(spark, small_dir):
    """Models of a year are the same when nothing after it is in the panel."""
    configs = modeling.read_configs(spark, small_dir).filter("family = 'bayesian_ridge'")
    years = spark.createDataFrame([(1, "Full_list", 2023)], "snapshot_id long, universe string, year int")
    asm = Assembly.from_tables(spark, small_dir)
    cut = Assembly.from_tables(spark, small_dir)
    cut.panel = store(asm.panel.filter(F.year("report_date") < 2023))
    found = [rows_of(modeling.Runs(spark, small_dir, configs, a, years).normalized(), ["company_id", "report_seq", "features"])
             for a in (asm, cut)]
    assert found[0] and found[0] == found[1]
