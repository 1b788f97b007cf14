"""Linear price models fitted from distributed sufficient statistics.

Every partition reduces its rows to per-run sums (n, sum x, sum y, sum y^2,
X'X upper triangle, X'y) with NumPy inside ``mapInPandas``; a grouped sum
merges the partitions. The driver receives d*(d+1)/2 + 2d + 3 numbers per run
(d <= nlarge - 1), never rows, and solves there:

* elastic net: coordinate descent on the centred Gram matrix, minimising
  (1/2n)|y - Xw - b|^2 + a*r*|w|_1 + (a/2)(1-r)|w|^2 on unscaled features;
* Bayesian ridge: evidence maximisation (MacKay 1992) on the eigenvalues of
  the centred Gram matrix, Gamma priors on both precisions.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _layout(d: int):
    iu = np.triu_indices(d)
    return iu, 3 + 2 * d + len(iu[0])


def gram_summary(df: DataFrame, keys: list[str], features: str = "features",
                 label: str = "price") -> DataFrame:
    """Per run: (keys, idx, val) sums of the sufficient statistics."""
    key_fields = [df.schema[k] for k in keys]
    schema = T.StructType([*key_fields, T.StructField("idx", T.IntegerType()),
                           T.StructField("val", T.DoubleType())])

    def reduce_partition(batches):
        acc: dict = {}
        for pdf in batches:
            for key, g in pdf.groupby(keys, sort=False, dropna=False):
                key = key if isinstance(key, tuple) else (key,)
                feats = g[features].tolist()
                d = len(feats[0]) if feats else 0
                X = np.asarray(feats, dtype=np.float64).reshape(len(feats), d)
                y = g[label].to_numpy(dtype=np.float64)
                iu, _ = _layout(d)
                vec = np.concatenate([[len(y), y.sum(), (y * y).sum()], X.sum(axis=0),
                                      X.T @ y, (X.T @ X)[iu]])
                acc[key] = acc[key] + vec if key in acc else vec
        for key, vec in acc.items():
            out = {k: [v] * len(vec) for k, v in zip(keys, key)}
            out["idx"] = np.arange(len(vec), dtype=np.int32)
            out["val"] = vec
            yield pd.DataFrame(out)

    parts = df.select(*keys, features, label).mapInPandas(reduce_partition, schema)
    return parts.groupBy(*keys, "idx").agg(F.sum("val").alias("val"))


class GramStats:
    """Centred statistics of one run."""

    def __init__(self, vec: np.ndarray):
        # Solve d from len = 3 + 2d + d(d+1)/2.
        size = len(vec)
        d = int(round((-5 + np.sqrt(25 + 8 * (size - 3))) / 2))
        iu, expected = _layout(d)
        if expected != size:
            raise ValueError("inconsistent statistics vector")
        self.d = d
        self.n = vec[0]
        sy, syy = vec[1], vec[2]
        sx = vec[3:3 + d]
        xty = vec[3 + d:3 + 2 * d]
        xtx = np.zeros((d, d))
        xtx[iu] = vec[3 + 2 * d:]
        xtx = xtx + np.triu(xtx, 1).T
        n = self.n
        self.x_mean = sx / n
        self.y_mean = sy / n
        self.xtx, self.xty, self.yty = xtx, xty, syy
        self.cxx = xtx - n * np.outer(self.x_mean, self.x_mean)
        self.cxy = xty - n * self.x_mean * self.y_mean
        self.cyy = syy - n * self.y_mean ** 2


def collect_stats(summary: DataFrame, keys: list[str]) -> dict[tuple, GramStats]:
    """Bring the per-run statistics to the driver (bounded by runs x d^2)."""
    grouped: dict[tuple, dict[int, float]] = {}
    for r in summary.collect():
        grouped.setdefault(tuple(r[k] for k in keys), {})[r["idx"]] = r["val"]
    out = {}
    for key, m in grouped.items():
        vec = np.array([m[i] for i in range(len(m))])
        out[key] = GramStats(vec)
    return out


def _soft(x, t):
    return np.sign(x) * max(abs(x) - t, 0.0)


def solve_elastic_net(st: GramStats, alpha=1.0, l1_ratio=0.5, fit_intercept=True,
                      max_iter=1000, tol=1e-4):
    """Cyclic coordinate descent; returns (weights, intercept, iterations)."""
    d, n = st.d, st.n
    if fit_intercept:
        G, c = st.cxx / n, st.cxy / n
    else:
        G, c = st.xtx / n, st.xty / n
    w = np.zeros(d)
    l1 = alpha * l1_ratio
    l2 = alpha * (1.0 - l1_ratio)
    it = 0
    for it in range(1, int(max_iter) + 1):
        w_max = 0.0
        dw_max = 0.0
        for j in range(d):
            if G[j, j] + l2 == 0:
                continue
            rho = c[j] - G[j] @ w + G[j, j] * w[j]
            new = _soft(rho, l1) / (G[j, j] + l2)
            dw_max = max(dw_max, abs(new - w[j]))
            w[j] = new
            w_max = max(w_max, abs(new))
        if w_max == 0.0 or dw_max / w_max < tol:
            break
    b = st.y_mean - st.x_mean @ w if fit_intercept else 0.0
    return w, float(b), it


def solve_bayesian_ridge(st: GramStats, max_iter=300, alpha_1=1e-6, alpha_2=1e-6,
                         lambda_1=1e-6, lambda_2=1e-6, tol=1e-3):
    """Evidence maximisation for noise precision alpha and weight precision
    lambda; weights are the posterior mean. Returns (weights, intercept, info)."""
    n, d = st.n, st.d
    if d == 0:
        return np.zeros(0), float(st.y_mean), {"alpha": None, "lambda": None, "iterations": 0}
    eig, V = np.linalg.eigh(st.cxx)
    eig = np.clip(eig, 0.0, None)
    proj = V.T @ st.cxy
    var_y = st.cyy / n
    alpha_ = 1.0 / (var_y + np.finfo(np.float64).eps)
    lambda_ = 1.0
    coef_old = None
    coef = np.zeros(d)
    it = 0
    for it in range(1, int(max_iter) + 1):
        coef = V @ (alpha_ * proj / (alpha_ * eig + lambda_))
        rss = st.cyy - 2.0 * coef @ st.cxy + coef @ st.cxx @ coef
        rss = max(rss, 0.0)
        gamma = float(np.sum(alpha_ * eig / (lambda_ + alpha_ * eig)))
        lambda_ = (gamma + 2 * lambda_1) / (float(coef @ coef) + 2 * lambda_2)
        alpha_ = (n - gamma + 2 * alpha_1) / (rss + 2 * alpha_2)
        if coef_old is not None and np.sum(np.abs(coef_old - coef)) < tol:
            break
        coef_old = coef
    coef = V @ (alpha_ * proj / (alpha_ * eig + lambda_))
    b = st.y_mean - st.x_mean @ coef
    return coef, float(b), {"alpha": alpha_, "lambda": lambda_, "iterations": it}


def linear_predictions(rows: DataFrame, coefs: DataFrame, keys: list[str],
                       features: str = "features") -> DataFrame:
    """prediction = features . weights + intercept, on the JVM side."""
    j = rows.join(coefs, keys)
    dot = F.aggregate(F.zip_with(features, "weights", lambda x, w: x * w), F.lit(0.0),
                      lambda acc, x: acc + x)
    return j.withColumn("prediction", dot + F.col("intercept")).drop("weights", "intercept")
