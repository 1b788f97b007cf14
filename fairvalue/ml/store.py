"""Fitted price models as a table, and predictions from that table alone.

A linear model is one row of weights. Other models take one row for each task that fitted a
part of them: a slice of a forest's trees, or a shard of a very large run. Slices of large trees
are stored in pieces as they grow, so that no task holds all of its trees. Every row to be
priced meets all parts of its run's model, and the price is their weighted mean.
"""

from __future__ import annotations

import json
import pickle
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fairvalue.ml import linear as L
from fairvalue.ml import trees as TR
from fairvalue.ml.fit import (LINEAR, SHARD_ROWS, TREES_PER_TASK, assign_tasks, feature_matrix, fit_local,
                              forest_chunk_trees, forest_settings, linear_coefficients, nothing_to_split, run_sizes)

# Nodes after which a piece of a forest is stored: 64 MB.
PIECE_NODES = 4_000_000


def fit_pieces(family: str, params: dict, X: np.ndarray, y: np.ndarray, chunk: int,
               piece_nodes: int = PIECE_NODES) -> Iterator[tuple[object, int]]:
    """The model of one task in pieces, each with its weight: its number of trees in forests, else 1."""
    forest = family == "random_forest"
    if forest and not nothing_to_split(X):
        for piece in TR.forest_pieces(X, y, piece_nodes, **forest_settings(params, chunk)):
            yield piece, len(piece.trees)
    else:
        yield fit_local(family, params, X, y, chunk), forest_chunk_trees(params, chunk) if forest else 1


def fit_models(data: DataFrame, keys: list[str], ids: list[str], family: str,
               shard_rows: int = SHARD_ROWS) -> DataFrame:
    """One model per run from the rows with ``fit_row``: keys, part, weight, weights, intercept, model.

    ``weights`` follow the order of the features; ``model`` holds the fitted part of other families.
    Runs without such rows have no model.
    """
    rows = data.filter("fit_row")
    if family in LINEAR:
        return linear_coefficients(rows, keys, family).select(
            *keys, F.lit(0).alias("part"), F.lit(1).cast("long").alias("weight"), "weights", "intercept",
            F.lit(None).cast("binary").alias("model"))
    forest = family == "random_forest"
    schema = T.StructType([*[data.schema[k] for k in keys], T.StructField("part", T.IntegerType()),
                           T.StructField("weight", T.LongType()), T.StructField("model", T.BinaryType())])

    def fit_part(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        pdf = pd.concat(list(batches)).sort_values(ids, kind="stable")
        params, chunk = json.loads(pdf["model_params"].iloc[0] or "{}"), int(pdf["_chunk"].iloc[0])
        task, run = int(pdf["_task"].iloc[0]), pdf[keys].head(1).copy()
        X, y = feature_matrix(pdf), pdf["price"].to_numpy(dtype=np.float64)
        del pdf
        for i, (model, weight) in enumerate(fit_pieces(family, params, X, y, chunk)):
            # A task has no more pieces than trees.
            yield run.assign(part=task * TREES_PER_TASK + i, weight=weight,
                             model=[pickle.dumps(model, pickle.HIGHEST_PROTOCOL)])

    rows = rows.select(*keys, *ids, "features", "price", "fit_row", F.lit(False).alias("score_row"), "model_params")
    tasks = assign_tasks(rows, keys, ids, forest, shard_rows, run_sizes(rows, keys))
    return tasks.groupBy("_task").applyInPandas(fit_part, schema).select(
        *keys, "part", "weight", F.lit(None).cast("array<double>").alias("weights"),
        F.lit(None).cast("double").alias("intercept"), "model")


def predict(models: DataFrame, rows: DataFrame, keys: list[str], ids: list[str],
            task_rows: int = SHARD_ROWS) -> DataFrame:
    """keys, ids and prediction for each row whose run has a model; ``models`` should be a stored table."""
    rows = rows.select(*keys, *ids, "features")
    linear = L.linear_predictions(rows, models.filter("weights is not null").select(*keys, "weights", "intercept"), keys)
    parts = models.filter("model is not null").select(*keys, "part", "weight", "model")
    sizes = rows.groupBy(*keys).agg(F.ceil(F.count("*") / task_rows).alias("deals"))
    slots = parts.select(*keys, (F.col("part") + 0).alias("slot"), "weight").withColumnRenamed("slot", "part_no")
    met = (rows.join(sizes, keys).withColumn("deal", F.pmod(F.xxhash64(*ids), F.col("deals"))).join(slots, keys)
           .select(*keys, *ids, "features", "part_no", "deal", "weight"))
    models_dealt = parts.join(sizes, keys).select(
        *keys, "part", F.explode(F.sequence(F.lit(0).cast("long"), F.col("deals") - 1)).alias("deal"), "model")
    schema = T.StructType([*[rows.schema[c] for c in (*keys, *ids)], T.StructField("prediction", T.DoubleType()),
                           T.StructField("weight", T.LongType())])

    def price(model: pd.DataFrame, pdf: pd.DataFrame) -> pd.DataFrame:
        out = pdf[[*keys, *ids]].copy()
        out["prediction"] = pickle.loads(model["model"].iloc[0]).predict(feature_matrix(pdf)) if len(pdf) else 0.0
        out["weight"] = pdf["weight"]
        return out

    priced = models_dealt.groupBy(*keys, "part", "deal").cogroup(met.groupBy(*keys, "part_no", "deal")).applyInPandas(price, schema)
    mean = F.sum(F.col("prediction") * F.col("weight")) / F.sum("weight")
    return linear.select(*keys, *ids, "prediction").unionByName(priced.groupBy(*keys, *ids).agg(mean.alias("prediction")))
