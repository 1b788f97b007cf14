"""Fit one price model per run and score rows, for every model family.

Input rows carry the run keys, ``features`` (array<double>), ``price``,
``fit_row`` (used for fitting) and ``score_row`` (to be predicted), and
``model_params`` (JSON text of the family's settings).

Linear families are fitted from distributed sufficient statistics
(:mod:`fairvalue.ml.linear`). Tree ensembles and the network are fitted in
grouped tasks. The rows of a run are dealt over shards of about ``shard_rows``
rows by a hash of their ids, and each shard is fitted with the run's full settings.
A price is the mean over the models of all shards, so rows with the same features
get the same price, a run with more rows takes more tasks, and no task outgrows
its memory.
"""

from __future__ import annotations

import json
from collections.abc import Iterable

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fairvalue.ml import linear as L
from fairvalue.ml import mlp as M
from fairvalue.ml import trees as TR
from fairvalue.session import store

FAMILIES = ("bayesian_ridge", "elastic_net", "random_forest", "column_boosting",
            "gradient_boosting", "row_boosting", "neural_net")
LINEAR = ("bayesian_ridge", "elastic_net")
# Rows of a run in one shard: at 120 features this is about 200 MB of doubles.
SHARD_ROWS = 200_000
# Trees of one forest grown by one task. The trees of a forest are
# independent, so a large forest is spread over several tasks (each with its
# own copy of the run's training rows) and the predictions are averaged.
TREES_PER_TASK = 200

# Settings of each family that the fitters use; anything else is reported.
USED_PARAMS = {
    "bayesian_ridge": {"max_iter", "alpha_1", "alpha_2", "lambda_1", "lambda_2"},
    "elastic_net": {"alpha", "l1_ratio", "fit_intercept", "max_iter", "tol"},
    "random_forest": {"n_estimators", "max_depth", "max_features", "min_samples_leaf",
                      "min_samples_split", "bootstrap"},
    "column_boosting": {"n_estimators", "learning_rate", "max_depth", "subsample",
                        "colsample_bytree", "min_child_weight"},
    "gradient_boosting": {"loss", "alpha", "n_estimators", "learning_rate", "max_depth",
                          "min_samples_leaf", "min_samples_split", "subsample"},
    "row_boosting": {"n_estimators", "learning_rate", "max_depth", "subsample"},
    "neural_net": {"epochs", "lr"},
}


def longest_first(families: Iterable[str]) -> list[str]:
    """Families in the order to fit them: networks have the longest single tasks, linear models the shortest."""
    return sorted(families, key=lambda family: (family != "neural_net", family in LINEAR, family))


def unused_params(family: str, params: dict) -> list[str]:
    """Settings without a counterpart in the fitter (reported, not applied)."""
    return sorted(set(params) - USED_PARAMS.get(family, set()))


class ConstantModel:
    def __init__(self, value: float):
        self.value = value

    def predict(self, X):
        return np.full(X.shape[0], self.value)


def forest_chunk_trees(params: dict, chunk: int) -> int:
    """Number of trees that task ``chunk`` of a forest grows."""
    n = int(params.get("n_estimators", 100))
    return max(0, min(TREES_PER_TASK, n - chunk * TREES_PER_TASK))


def forest_settings(params: dict, chunk: int) -> dict:
    """Settings of the slice of a forest that task ``chunk`` grows."""
    return {"n_estimators": forest_chunk_trees(params, chunk), "max_depth": params.get("max_depth"),
            "max_features": params.get("max_features", "sqrt"),
            "min_samples_leaf": int(params.get("min_samples_leaf", 1)),
            "min_samples_split": int(params.get("min_samples_split", 2)),
            "bootstrap": bool(params.get("bootstrap", True)), "seed": [0, chunk]}


def nothing_to_split(X: np.ndarray) -> bool:
    return X.shape[0] == 0 or X.shape[1] == 0 or bool((X == X[0]).all())


def fit_local(family: str, params: dict, X: np.ndarray, y: np.ndarray, chunk: int = 0):
    """Fit one shard in memory.

    For forests, ``chunk`` selects the slice of trees this task grows; each
    slice draws from its own seed stream derived from the forest seed 0.
    """
    if X.shape[0] == 0:
        return ConstantModel(float("nan"))
    if X.shape[1] == 0 or family != "neural_net" and nothing_to_split(X):
        return ConstantModel(float(np.mean(y)))
    p = params
    if family == "random_forest":
        return TR.fit_random_forest(X, y, **forest_settings(p, chunk))
    if family == "column_boosting":
        return TR.fit_gradient_boosting(
            X, y, n_estimators=int(p.get("n_estimators", 100)),
            learning_rate=float(p.get("learning_rate", 0.3)), max_depth=int(p.get("max_depth", 6)),
            subsample=float(p.get("subsample", 1.0)),
            colsample=float(p.get("colsample_bytree", 1.0)),
            min_child_weight=float(p.get("min_child_weight", 1.0)), reg_lambda=1.0, seed=0)
    if family == "gradient_boosting":
        return TR.fit_gradient_boosting(
            X, y, loss=p.get("loss", "squared_error"), alpha=float(p.get("alpha", 0.9)),
            n_estimators=int(p.get("n_estimators", 100)),
            learning_rate=float(p.get("learning_rate", 0.1)), max_depth=int(p.get("max_depth", 3)),
            min_samples_leaf=int(p.get("min_samples_leaf", 1)),
            min_samples_split=int(p.get("min_samples_split", 2)),
            subsample=float(p.get("subsample", 1.0)), seed=0)
    if family == "row_boosting":
        # Ordered-boosting libraries regularise leaves (l2 3 by default).
        return TR.fit_gradient_boosting(
            X, y, n_estimators=int(p.get("n_estimators", 100)),
            learning_rate=float(p.get("learning_rate", 0.03)), max_depth=int(p.get("max_depth", 6)),
            subsample=float(p.get("subsample", 1.0)), reg_lambda=3.0, seed=0)
    if family == "neural_net":
        return M.MLPModel(M.fit_mlp(X, y, epochs=int(p.get("epochs", 1000)),
                                    lr=float(p.get("lr", 0.001)), seed=42))
    raise ValueError(f"family {family!r} has no in-task fitter")


def feature_matrix(pdf: pd.DataFrame) -> np.ndarray:
    """The column ``features`` as a matrix; runs may have no features at all."""
    width = len(pdf["features"].iloc[0]) if len(pdf) else 0
    return np.asarray(pdf["features"].tolist(), dtype=np.float64).reshape(len(pdf), width)


def run_sizes(sel: DataFrame, keys: list[str]) -> list[Row]:
    """Rows to fit and to score, and the settings, of each run."""
    return sel.groupBy(*keys).agg(F.count_if("fit_row").alias("n_fit"), F.count_if("score_row").alias("n_score"),
                                  F.first("model_params").alias("params")).collect()


def assign_tasks(sel: DataFrame, keys: list[str], ids: list[str], forest: bool, shard_rows: int,
                 sizes: list[Row]) -> DataFrame:
    """Number the fitting tasks, runs with the costliest first, one shuffle partition each.

    A task is one shard of a run (and, for forests, one slice of its trees). The
    driver sees one row per run. Range partitioning on the task number gives
    every task its own partition (hash partitioning of a few keys leaves some
    empty and doubles up others), and partitions start in number order.
    """
    runs = []
    for r in sizes:
        p = json.loads(r["params"] or "{}")
        steps = int(p.get("n_estimators", p.get("epochs", 100)))
        chunks = max(1, -(-steps // TREES_PER_TASK)) if forest else 1
        shards = max(1, -(-max(r["n_fit"], r["n_score"]) // shard_rows))
        runs.append((r["n_fit"] / shards * steps / chunks, [r[k] for k in keys], shards, chunks))
    rows, first = [], 0
    for _, key, shards, chunks in sorted(runs, key=lambda run: run[0], reverse=True):
        rows.append((*key, shards, chunks, first))
        first += shards * chunks
    schema = T.StructType([*[sel.schema[k] for k in keys],
                           *[T.StructField(c, T.IntegerType()) for c in ("_shards", "_chunks", "_first")]])
    plan = F.broadcast(sel.sparkSession.createDataFrame(rows, schema))
    dealt = sel.join(plan, keys).select("*", F.explode(F.sequence(F.lit(0), F.col("_chunks") - 1)).alias("_chunk"))
    shard = F.pmod(F.xxhash64(*ids), F.col("_shards")).cast("int")
    return dealt.withColumn("_task", F.col("_first") + shard * F.col("_chunks") + F.col("_chunk")).drop(
        "_shards", "_chunks", "_first").repartitionByRange(max(1, first), "_task")


def _grouped_fit(data: DataFrame, keys: list[str], ids: list[str], family: str,
                 shard_rows: int) -> DataFrame:
    forest = family == "random_forest"
    schema = T.StructType([*[data.schema[k] for k in keys], *[data.schema[i] for i in ids],
                           T.StructField("prediction", T.DoubleType()),
                           T.StructField("_trees", T.LongType())])
    cols = [*keys, *ids]

    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        # Rows arrive in shuffle order; sorting makes sampling, and so a
        # retried task's output, independent of it.
        pdf = pdf.sort_values(ids, kind="stable").reset_index(drop=True)
        params = json.loads(pdf["model_params"].iloc[0] or "{}")
        chunk = int(pdf["_chunk"].iloc[0])
        fit = pdf[pdf["fit_row"]]
        d = len(fit["features"].iloc[0]) if len(fit) else 0
        X = np.asarray(fit["features"].tolist(), dtype=np.float64).reshape(len(fit), d)
        y = fit["price"].to_numpy(dtype=np.float64)
        model = fit_local(family, params, X, y, chunk)
        score = pdf[pdf["score_row"]]
        Xs = np.asarray(score["features"].tolist(), dtype=np.float64).reshape(len(score), d)
        out = score[cols].copy()
        out["prediction"] = model.predict(Xs) if len(score) else np.zeros(0)
        out["_trees"] = forest_chunk_trees(params, chunk) if forest else 1
        return out

    sel = data.select(*keys, *ids, "features", "price", "fit_row", "score_row", "model_params")
    sizes = run_sizes(sel, keys)
    if any(max(r["n_fit"], r["n_score"]) > shard_rows for r in sizes):
        # Each row to be priced has to meet the models of all shards.
        from fairvalue.ml.store import fit_models, predict

        models = store(fit_models(data, keys, ids, family, shard_rows))
        return predict(models, data.filter("score_row"), keys, ids, shard_rows)
    sel = assign_tasks(sel, keys, ids, forest, shard_rows, sizes)
    out = sel.groupBy("_task").applyInPandas(run, schema)
    if not forest:
        return out.drop("_trees")
    # Forest prediction: the mean over all trees, from each slice's mean.
    return out.groupBy(*keys, *ids).agg(
        (F.sum(F.col("prediction") * F.col("_trees")) / F.sum("_trees")).alias("prediction"))


def linear_coefficients(rows: DataFrame, keys: list[str], family: str) -> DataFrame:
    """Weights and intercept of each run's linear model, fitted on all of its rows."""
    spark = rows.sparkSession
    stats = L.collect_stats(L.gram_summary(rows, keys), keys)
    params = {tuple(r[k] for k in keys): json.loads(r["model_params"] or "{}")
              for r in rows.select(*keys, "model_params").distinct().collect()}
    coefs = []
    for key, st in stats.items():
        p = params.get(key, {})
        if family == "elastic_net":
            w, b, _ = L.solve_elastic_net(
                st, alpha=float(p.get("alpha", 1.0)), l1_ratio=float(p.get("l1_ratio", 0.5)),
                fit_intercept=bool(p.get("fit_intercept", True)),
                max_iter=int(p.get("max_iter", 1000)), tol=float(p.get("tol", 1e-4)))
        else:
            w, b, _ = L.solve_bayesian_ridge(
                st, max_iter=int(p.get("max_iter", 300)),
                alpha_1=float(p.get("alpha_1", 1e-6)), alpha_2=float(p.get("alpha_2", 1e-6)),
                lambda_1=float(p.get("lambda_1", 1e-6)), lambda_2=float(p.get("lambda_2", 1e-6)))
        coefs.append((*key, [float(x) for x in w], b))
    schema = T.StructType([*[rows.schema[k] for k in keys],
                           T.StructField("weights", T.ArrayType(T.DoubleType())),
                           T.StructField("intercept", T.DoubleType())])
    return spark.createDataFrame(coefs, schema)


def _linear_fit(data: DataFrame, keys: list[str], ids: list[str], family: str) -> DataFrame:
    # One row per run: bounded by the number of runs, safe to broadcast.
    coefs = F.broadcast(linear_coefficients(data.filter("fit_row"), keys, family))
    scored = data.filter("score_row").select(*keys, *ids, "features")
    return L.linear_predictions(scored, coefs, keys).select(*keys, *ids, "prediction")


def fit_predict(data: DataFrame, keys: list[str], ids: list[str], family: str,
                shard_rows: int = SHARD_ROWS) -> DataFrame:
    """Predictions for the score rows of every run."""
    if family not in FAMILIES:
        raise ValueError(f"unknown model family {family!r}")
    if family in LINEAR:
        return _linear_fit(data, keys, ids, family)
    return _grouped_fit(data, keys, ids, family, shard_rows)
