import json

import numpy as np
import pytest
from pyspark.sql import functions as F

from fairvalue.ml import mlp as MLP
from fairvalue.ml import trees as TR
from fairvalue.ml.fit import fit_predict

KEYS = ["run"]
IDS = ["row_id"]


def _brute_best_gain(B, g, h, w, sel, feats, lam, min_leaf):
    best = -np.inf
    for f in feats:
        for b in np.unique(B[sel, f]):
            left = sel & (B[:, f] <= b)
            right = sel & (B[:, f] > b)
            if w[left].sum() < min_leaf or w[right].sum() < min_leaf:
                continue
            gl, hl, gr, hr = g[left].sum(), h[left].sum(), g[right].sum(), h[right].sum()
            gain = gl ** 2 / (hl + lam) + gr ** 2 / (hr + lam) - (gl + gr) ** 2 / (hl + hr + lam)
            best = max(best, gain)
    return best


@pytest.mark.parametrize("search", [TR._dense_splits, TR._sparse_splits])
def test_split_search_matches_brute_force(search):
    rng = np.random.default_rng(7)
    n, d, m, k = 300, 6, 9, 4
    X = rng.normal(size=(n, d))
    X[:, 2] = np.round(X[:, 2])  # few distinct values
    X[:, 3] = 1.0  # constant column: never a split
    y = 2 * X[:, 0] + X[:, 1] ** 2 + rng.normal(size=n)
    B, thr, nb = TR.bin_features(X, max_bins=16)
    ntr = np.array([len(t) for t in thr])
    lr = rng.integers(0, m, n)
    pick = np.stack([rng.choice(d, k, replace=False) for _ in range(m)])
    w = rng.integers(0, 3, n).astype(float)
    g, h = -y * w, w.copy()
    rows = np.nonzero(w > 0)[0]
    lam, min_leaf = 1.0, 2
    feat, cut = search(lr[rows], m, k, nb, B[rows[:, None], pick[lr[rows]]], g[rows], h[rows],
                       w[rows], pick, ntr, reg_lambda=lam, min_leaf=min_leaf, min_split=2,
                       min_hess=0.0)
    for node in range(m):
        sel = (lr == node) & (w > 0)
        want = _brute_best_gain(B, g, h, w, sel, pick[node], lam, min_leaf)
        if feat[node] < 0:
            assert not np.isfinite(want) or want <= 1e-12
            continue
        f, b = feat[node], cut[node]
        got = _brute_best_gain(B, g, h, w, sel & (B[:, f] <= b) | sel & (B[:, f] > b), [f],
                               lam, min_leaf)
        left = sel & (B[:, f] <= b)
        gl, hl = g[left].sum(), h[left].sum()
        gr, hr = g[sel].sum() - gl, h[sel].sum() - hl
        chosen = gl ** 2 / (hl + lam) + gr ** 2 / (hr + lam) - (gl + gr) ** 2 / (hl + hr + lam)
        assert got >= chosen - 1e-9
        assert abs(chosen - want) <= 1e-9 * max(1.0, abs(want))


def _dataset(spark, n=240, runs=("a", "b"), seed=3):
    """Synthetic runs: price grows with the first two features."""
    rng = np.random.default_rng(seed)
    rows = []
    rid = 0
    for run in runs:
        for i in range(n):
            x = rng.uniform(0.1, 1.0, size=5)
            price = 10 + 40 * x[0] + 20 * x[1] ** 2 + rng.normal(scale=1.0)
            rows.append((run, rid, [float(v) for v in x], float(price), i % 5 != 0, i % 5 == 0))
            rid += 1
    # Odd rows: an exact duplicate of a feature vector with another price,
    # and a training row with all-zero features.
    rows.append((runs[0], rid, rows[0][2], rows[0][3] + 5.0, True, False))
    rows.append((runs[0], rid + 1, [0.0] * 5, 12.0, True, False))
    return spark.createDataFrame(
        rows, "run string, row_id bigint, features array<double>, price double, "
              "fit_row boolean, score_row boolean")


PARAMS = {
    "bayesian_ridge": {"max_iter": 300},
    "elastic_net": {"alpha": 0.001, "l1_ratio": 0.5, "fit_intercept": True, "max_iter": 2000},
    "random_forest": {"n_estimators": 450, "max_depth": 12, "max_features": "sqrt",
                      "min_samples_leaf": 2, "min_samples_split": 4, "bootstrap": True},
    "column_boosting": {"n_estimators": 150, "learning_rate": 0.1, "max_depth": 3,
                        "subsample": 0.8, "colsample_bytree": 0.8, "min_child_weight": 1},
    "gradient_boosting": {"loss": "huber", "alpha": 0.9, "n_estimators": 150,
                          "learning_rate": 0.1, "max_depth": 3},
    "row_boosting": {"n_estimators": 200, "learning_rate": 0.1, "max_depth": 4,
                     "subsample": 0.7},
    "neural_net": {"epochs": 3000, "lr": 0.01},
}


def _with_params(df, family):
    return df.withColumn("model_params", F.lit(json.dumps(PARAMS[family])))


def _errors(df, pred):
    got = pred.join(df.select(*KEYS, *IDS, "price"), [*KEYS, *IDS]).toPandas()
    train = df.filter("fit_row").groupBy(*KEYS).agg(F.avg("price").alias("m")).toPandas()
    got = got.merge(train, on="run")
    model = np.mean(np.abs(got["prediction"] - got["price"]))
    baseline = np.mean(np.abs(got["m"] - got["price"]))
    return got, model, baseline


@pytest.mark.parametrize("family", sorted(PARAMS))
def test_family_beats_mean_on_held_out_rows(spark, family):
    df = _with_params(_dataset(spark), family)
    pred = fit_predict(df, KEYS, IDS, family)
    got, model, baseline = _errors(df, pred)
    assert len(got) == df.filter("score_row").count()
    assert got.groupby(["run", "row_id"]).size().max() == 1
    assert np.isfinite(got["prediction"]).all()
    assert model < 0.6 * baseline, (model, baseline)
    if family in ("random_forest",):
        lo, hi = df.filter("fit_row").agg(F.min("price"), F.max("price")).first()
        assert got["prediction"].between(lo, hi).all()


def test_forest_slices_are_repeatable(spark):
    df = _with_params(_dataset(spark, n=120, runs=("a",)), "random_forest")
    one = sorted(map(tuple, fit_predict(df, KEYS, IDS, "random_forest").collect()))
    two = sorted(map(tuple, fit_predict(df.repartition(5), KEYS, IDS, "random_forest").collect()))
    assert one == two


@pytest.mark.parametrize("family", ["random_forest", "gradient_boosting", "neural_net"])
def test_large_runs_are_fitted_in_shards(spark, family):
    df = _with_params(_dataset(spark, n=400, runs=("a", "b")), family)
    got, model, baseline = _errors(df, fit_predict(df, KEYS, IDS, family, shard_rows=150))
    assert len(got) == df.filter("score_row").count()
    assert np.isfinite(got["prediction"]).all()
    assert model < baseline, (model, baseline)


def test_most_mispriced_ranks_scored_reports(spark, small_dir):
    """The flagship list is the scored newest reports ranked by absolute
    percent upside, recomputed here with pandas from the same scores."""
    from fairvalue.plans import modeling

    cid = modeling._default_config_id(spark, small_dir, modeling.FLAGSHIP_SCORING)
    scored = modeling.score_latest_reports(spark, small_dir, cid).toPandas()
    top = modeling.most_mispriced(spark, small_dir, n=5, config_id=cid).toPandas()

    scored = scored[scored["current_price"] > 0].copy()
    scored["pct"] = ((scored["predicted_price"] - scored["current_price"])
                     / scored["current_price"] * 100)
    scored["key"] = scored["pct"].abs()
    expected = scored.sort_values(["key", "ticker"], ascending=[False, True]).head(5)

    assert list(top["rank"]) == list(range(1, len(expected) + 1))
    assert list(top["ticker"]) == list(expected["ticker"])
    assert np.allclose(top["upside_pct"].to_numpy(float), expected["pct"].to_numpy(float),
                       atol=0.006)
    for pct, direction in zip(expected["pct"], top["direction"]):
        assert direction == ("Long" if pct > 0 else "Short" if pct < 0 else "Neutral")


@pytest.mark.parametrize("family", ["random_forest", "row_boosting"])
def test_rows_alike_get_one_price_in_a_run_of_many_shards(spark, family):
    rows = spark.range(400).select(
        F.lit(1).alias("run"), F.col("id").alias("row_id"), F.array((F.col("id") % 40).cast("double")).alias("features"),
        (3 + F.col("id") % 40 + F.col("id") % 7).cast("double").alias("price"), F.lit(True).alias("fit_row"), F.lit(True).alias("score_row"),
        F.lit('{"n_estimators": 30, "learning_rate": 0.2}').alias("model_params"))
    priced = fit_predict(rows, ["run"], ["row_id"], family, shard_rows=100)
    alike = priced.groupBy(F.col("row_id") % 40).agg((F.max("prediction") - F.min("prediction")).alias("gap"), F.count("*").alias("n")).collect()
    assert len(alike) == 40 and all(r.n == 10 and r.gap < 1e-9 for r in alike)


@pytest.mark.parametrize("loss", ["squared_error", "huber"])
def test_histograms_in_blocks_grow_the_same_trees(monkeypatch, loss):
    rng = np.random.default_rng(5)
    X = rng.normal(size=(900, 7))
    y = 3 * X[:, 0] + X[:, 1] ** 2
    whole = TR.fit_gradient_boosting(X, y, loss=loss, n_estimators=5, subsample=0.7).predict(X)
    monkeypatch.setattr(TR, "BLOCK", 1500)
    assert (TR.fit_gradient_boosting(X, y, loss=loss, n_estimators=5, subsample=0.7).predict(X) == whole).all()


def test_network_gradient_adds_up_over_blocks_of_rows(monkeypatch):
    rng = np.random.default_rng(6)
    X, y = rng.normal(size=(50, 4)), rng.normal(size=50)
    params = MLP.init_weights(4)
    loss, whole = MLP.gradients(params, X, y)
    monkeypatch.setattr(MLP, "BLOCK_ROWS", 16)
    in_blocks, parts = MLP.gradients(params, X, y)
    assert np.isclose(loss, in_blocks) and all(np.allclose(a, b) for a, b in zip(whole, parts))


def test_network_of_single_precision_learns_and_large_prices_stay_finite():
    rng = np.random.default_rng(6)
    X = rng.uniform(size=(300, 4))
    y = 20 + 30 * X[:, 0]
    params = MLP.fit_mlp(X, y, epochs=800, lr=0.01)
    assert all(p.dtype == np.float32 for p in params)
    assert np.mean((MLP.predict(params, X) - y) ** 2) < 0.1 * np.var(y)
    assert np.isfinite(MLP.predict(MLP.fit_mlp(X, y * 1e25, epochs=20, lr=0.01), X)).all()


def test_running_means_of_unreached_units_end_at_zero():
    X, y = np.ones((4, 3)), np.full(4, 5.0)
    params = MLP.init_weights(3)
    params[1][0] = -100.0  # the first unit is off for every row
    ones = [np.ones_like(p) for p in params]
    _, m, _, _ = MLP.adam_steps(params, ones, ones, 0, X, y, 8000, 0.0)
    assert (m[0][:, 0] == 0).all()
