"""Panel preparation: sparsity pruning, imputation, correlation, selection,
normalisation.

Every function takes ``keys``, the columns that identify one preparation run
(by default a universe: ``snapshot_id, universe``; for a batch of tuned
settings also ``config_id``), so many runs are prepared in the same jobs.
Run parameters (``col_allowed``, ``row_allowed``, ``nlarge``) are columns of
the panel rows, attached by :func:`with_params` from scalars or from a small
table keyed by ``keys``.

Per-item statistics are grouped aggregates over one row per present item,
combined before the shuffle. What they yield per run (item lists, coefficients,
medians) has a few hundred entries, whatever the number of companies. It is
broadcast and applied to each row's item map in place, so rows are neither
taken apart nor shuffled to fill their gaps.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fairvalue.functions.numeric import trunc_toward_zero
from fairvalue.functions.ordering import ordered_scan
from fairvalue.session import store

UNIVERSE = ["snapshot_id", "universe"]
ROW_KEY = ["company_id", "report_seq"]
DEFAULT_COL_ALLOWED = 0.590001
DEFAULT_ROW_ALLOWED = 0.484
DEFAULT_NLARGE = 10
PARAMS = ("col_allowed", "row_allowed", "nlarge")


def with_params(panel: DataFrame, keys: list[str], params: DataFrame | dict | None = None
                ) -> DataFrame:
    """Attach run parameters as columns.

    ``params`` is a dict of scalars, or a DataFrame keyed by ``keys`` (or a
    subset of them) holding the parameter columns.
    """
    if params is None:
        params = {}
    if isinstance(params, dict):
        vals = {"col_allowed": DEFAULT_COL_ALLOWED, "row_allowed": DEFAULT_ROW_ALLOWED,
                "nlarge": DEFAULT_NLARGE, **params}
        out = panel
        for k in PARAMS:
            if k not in panel.columns:
                cast = "int" if k == "nlarge" else "double"
                out = out.withColumn(k, F.lit(vals[k]).cast(cast))
        return out
    on = [k for k in keys if k in params.columns]
    return panel.join(F.broadcast(params.select(*on, *PARAMS)), on)


def run_params(panel: DataFrame, keys: list[str]) -> DataFrame:
    """One row of parameters per run."""
    return panel.groupBy(*keys).agg(*[F.first(p).alias(p) for p in PARAMS])


def missing_profile(panel: DataFrame, keys: list[str] = UNIVERSE) -> DataFrame:
    """Per run and item: rows lacking the item, and the run's row count."""
    rows = panel.groupBy(*keys).agg(F.count(F.lit(1)).alias("rows"))
    present = panel.select(*keys, F.explode(F.map_keys("items")).alias("item")).groupBy(
        *keys, "item").agg(F.count(F.lit(1)).alias("present"))
    return present.join(rows, keys).select(
        *keys, "item", (F.col("rows") - F.col("present")).alias("missing"), "rows")


def drop_sparse_columns(panel: DataFrame, keys: list[str] = UNIVERSE) -> DataFrame:
    """Item kept unless missing > rows * col_allowed (double product)."""
    prof = missing_profile(panel, keys).join(run_params(panel, keys), keys)
    kept = ~(F.col("missing") > F.col("rows").cast("double") * F.col("col_allowed"))
    return prof.select(*keys, "item", "missing", "rows", kept.alias("kept"))


def kept_item_lists(columns: DataFrame, keys: list[str]) -> DataFrame:
    """Sorted kept item labels per run (a small table)."""
    return columns.filter("kept").groupBy(*keys).agg(
        F.array_sort(F.collect_list("item")).alias("kept_items"))


def drop_sparse_rows(panel: DataFrame, keys: list[str] = UNIVERSE,
                     columns: DataFrame | None = None) -> DataFrame:
    """Per panel row: gaps among kept items, width (kept + 2) and kept flag."""
    columns = columns if columns is not None else drop_sparse_columns(panel, keys)
    lists = kept_item_lists(columns, keys)
    j = panel.join(F.broadcast(lists), keys, "left").withColumn(
        "kept_items", F.coalesce("kept_items", F.array().cast("array<string>")))
    # Kept items the row lacks; the hash-based intersection costs one pass
    # over both lists, where a key test per kept item would scan the map.
    missing = F.size("kept_items") - F.size(F.array_intersect("kept_items", F.map_keys("items")))
    width = F.size("kept_items") + 2
    kept = ~(missing > width.cast("double") * F.col("row_allowed"))
    return j.select("*", missing.cast("int").alias("missing_items"),
                    width.cast("int").alias("width"), kept.alias("kept"))


def surviving_rows(panel: DataFrame, keys: list[str] = UNIVERSE) -> DataFrame:
    """Rows kept by row pruning, carrying their run's kept item list."""
    return drop_sparse_rows(panel, keys).filter("kept").drop("missing_items", "width", "kept")


def kept_items(rows: DataFrame, keys: list[str]) -> DataFrame:
    """One row per run and kept item; every row of a run carries the same list."""
    return rows.groupBy(*keys).agg(F.first("kept_items").alias("kept_items")).select(
        *keys, F.explode("kept_items").alias("item"))


def fit_price_imputer(rows: DataFrame, keys: list[str] = UNIVERSE) -> DataFrame:
    """Least-squares line item = intercept + slope * price per kept item.

    ``rows`` are surviving rows with ``kept_items``. When price does not vary
    among the rows holding the item, slope is 0 and the intercept is the
    item's mean. A kept item with no value fails the job, naming it.
    """
    stats = rows.select(*keys, "price", F.explode("items").alias("item", "value")).groupBy(
        *keys, "item").agg(
        F.count(F.lit(1)).alias("n_obs"), F.var_pop("price").alias("vx"),
        F.covar_pop("value", "price").alias("cxy"), F.avg("value").alias("my"),
        F.avg("price").alias("mx"))
    j = kept_items(rows, keys).join(stats, [*keys, "item"], "left")
    varies = F.col("vx") > 0
    slope = F.when(varies, F.col("cxy") / F.col("vx")).otherwise(F.lit(0.0))
    intercept = F.when(varies, F.col("my") - slope * F.col("mx")).otherwise(F.col("my"))
    n_obs = F.coalesce("n_obs", F.lit(0)).cast("bigint")
    err = F.raise_error(F.concat(F.lit("no observed value for item '"), F.col("item"),
                                 F.lit("' in universe '"), F.col("universe").cast("string"),
                                 F.lit("'")))
    checked = F.when(n_obs == 0, err.cast("double")).otherwise(slope)
    return j.select(*keys, "item", checked.alias("slope"), intercept.alias("intercept"),
                    n_obs.alias("n_obs"))


def item_map(table: DataFrame, keys: list[str], *values: str) -> DataFrame:
    """``fallbacks`` per key: a map from each item, in order, to a struct of ``values``."""
    entry = F.struct(F.col("item").alias("key"), F.struct(*values).alias("value"))
    return table.groupBy(*keys).agg(
        F.map_from_entries(F.array_sort(F.collect_list(entry))).alias("fallbacks"))


def fill_items(rows: DataFrame, fallbacks: DataFrame, keys: list[str], estimate) -> DataFrame:
    """Add ``values``: each item of the row's fallbacks as observed, else estimated from them.

    Rows whose key has no fallbacks get an empty map.
    """
    def one(_, fallback, value):
        return F.when(fallback.isNotNull(), F.struct(
            F.coalesce(value, estimate(fallback)).alias("v")))

    filled = F.map_filter(F.map_zip_with("fallbacks", "items", one), lambda _, v: v.isNotNull())
    values = F.transform_values(filled, lambda _, v: v["v"])
    empty = F.map_from_entries(F.array().cast("array<struct<key:string,value:double>>"))
    return rows.join(F.broadcast(fallbacks), keys, "left").withColumn(
        "values", F.coalesce(values, empty)).drop("fallbacks")


def impute_by_price(rows: DataFrame, keys: list[str] = UNIVERSE,
                    fit: DataFrame | None = None) -> DataFrame:
    """Observed value, else the fitted line at the row's price truncated
    toward zero, for every kept item; dropped items are absent."""
    fit = fit if fit is not None else fit_price_imputer(rows, keys)
    return fill_items(rows, item_map(fit, keys, "slope", "intercept"), keys, lambda line:
                      trunc_toward_zero(line["intercept"] + line["slope"] * F.col("price")))


def price_band(price):
    return F.floor(F.log2(price))


def value_cell(value):
    """Number of the narrow range that holds ``value``; larger values never have smaller numbers."""
    return (F.signum(value) * F.floor(F.log2(F.abs(value) + 1) * 16)).cast("int")


def group_medians(obs: DataFrame, groups: list[str], name: str) -> DataFrame:
    """Exact median of ``value`` per group: the mean of the middle one or two.

    Values are first counted by narrow ranges. Only those in the ranges of the middle
    ones are sorted and numbered, over all tasks, so no task holds a whole group.
    """
    obs = obs.filter("value is not null").withColumn("_cell", value_cell(F.col("value")))
    whole = Window.partitionBy(*groups)
    cells = obs.groupBy(*groups, "_cell").agg(F.count(F.lit(1)).alias("_n")).select(
        *groups, "_cell", "_n", (F.sum("_n").over(whole.orderBy("_cell")) - F.col("_n")).alias("_below"),
        F.sum("_n").over(whole).alias("_size"))
    # Places of the middle two, the same one in groups of odd size.
    low, high = F.expr("(_size + 1) div 2"), F.expr("_size div 2 + 1")
    middle = cells.filter((F.col("_below") < high) & (F.col("_below") + F.col("_n") >= low)).drop("_n")
    near = obs.join(F.broadcast(middle), [*groups, "_cell"]).groupBy(
        *groups, "_below", "_size", "value").agg(F.count(F.lit(1)).alias("_copies"))
    placed = ordered_scan(near, [F.col("value").asc()], running={"_upto": F.col("_copies")},
                          partition_by=[*groups, "_below"])
    last = F.col("_below") + F.col("_upto")
    hits = sum(place.between(last - F.col("_copies") + 1, last).cast("int") for place in (low, high))
    return placed.withColumn("_hits", hits).filter("_hits > 0").groupBy(*groups).agg(
        (F.sum(F.col("value") * F.col("_hits")) / 2).alias(name))


def impute_by_peer_median(rows: DataFrame, keys: list[str] = UNIVERSE) -> DataFrame:
    """Observed value, else the median of the item among rows of the same run
    and price band floor(log2(price)), else over the whole run."""
    banded = rows.withColumn("_band", price_band(F.col("price")))
    kept = kept_items(rows, keys)
    obs = banded.select(*keys, "_band", F.explode("items").alias("item", "value")).join(
        F.broadcast(kept), [*keys, "item"], "left_semi")
    band_med = group_medians(obs, [*keys, "_band", "item"], "band_med")
    run_med = group_medians(obs, [*keys, "item"], "run_med")
    medians = (banded.select(*keys, "_band").distinct().join(kept, keys)
               .join(band_med, [*keys, "_band", "item"], "left")
               .join(run_med, [*keys, "item"], "left")
               .withColumn("median", F.coalesce("band_med", "run_med")))
    return fill_items(banded, item_map(medians, [*keys, "_band"], "median"), [*keys, "_band"],
                      lambda peers: peers["median"]).drop("_band")


def price_correlations(filled: DataFrame, keys: list[str] = UNIVERSE) -> DataFrame:
    """|Pearson correlation| of each filled item with price; NULL when either
    side has zero variance or there are fewer than two rows."""
    long = filled.select(*keys, "price", F.explode("values").alias("item", "v"))
    st = long.groupBy(*keys, "item").agg(
        F.count(F.lit(1)).alias("n"), F.covar_pop("v", "price").alias("c"),
        F.var_pop("v").alias("vv"), F.var_pop("price").alias("vp"))
    ok = (F.col("n") >= 2) & (F.col("vv") > 0) & (F.col("vp") > 0)
    corr = F.least(F.lit(1.0), F.abs(F.col("c") / F.sqrt(F.col("vv") * F.col("vp"))))
    return st.select(*keys, "item", F.when(ok, corr).alias("correlation"))


def select_features(corrs: DataFrame, params: DataFrame, keys: list[str] = UNIVERSE
                    ) -> DataFrame:
    """Top ``nlarge - 1`` items per run by correlation (rounded to 10
    places), NULLs last, ties by item label; price is the first place."""
    j = corrs.join(params.select(*keys, "nlarge"), keys)
    w = Window.partitionBy(*keys).orderBy(
        F.round("correlation", 10).desc_nulls_last(), F.col("item").asc())
    ranked = j.withColumn("rank", F.row_number().over(w).cast("int"))
    return ranked.filter(F.col("rank") <= F.col("nlarge") - 1).select(
        *keys, "rank", "item", "correlation")


def feature_lists(selected: DataFrame, keys: list[str]) -> DataFrame:
    """Chosen items per run in rank order (the model's feature order)."""
    return selected.groupBy(*keys).agg(F.transform(
        F.array_sort(F.collect_list(F.struct("rank", "item"))), lambda s: s["item"]
    ).alias("feature_items"))


def l2_normalize(df: DataFrame, vec: str, out: str) -> DataFrame:
    """Add ``out``: array column ``vec`` scaled to unit length (unchanged when
    its norm is 0). The norm is its own column, so it is computed once per
    row, not once per element inside the scaling lambda."""
    norm = F.sqrt(F.aggregate(vec, F.lit(0.0), lambda acc, x: acc + x * x))
    scaled = F.when(F.col("_norm") > 0, F.transform(vec, lambda x: x / F.col("_norm"))
                    ).otherwise(F.col(vec))
    return df.withColumn("_norm", norm).withColumn(out, scaled).drop("_norm")


def normalize_rows(filled: DataFrame, selected: DataFrame, keys: list[str] = UNIVERSE
                   ) -> DataFrame:
    """Feature vector per row in rank order, scaled to unit length; empty in runs without features."""
    j = filled.join(F.broadcast(feature_lists(selected, keys)), keys, "left")
    raw = F.transform(F.coalesce("feature_items", F.array().cast("array<string>")), lambda k: F.col("values")[k])
    return l2_normalize(j.withColumn("_raw", raw), "_raw", "features").drop(
        "feature_items", "_raw")


class Preparation:
    """All preparation stages for one set of runs.

    ``panel`` carries the run keys and parameter columns (see
    :func:`with_params`). Stages are lazy DataFrames.
    """

    def __init__(self, panel: DataFrame, keys: list[str] = UNIVERSE, imputer: str = "price",
                 on_empty_item: str = "raise"):
        """``on_empty_item``: 'raise' fails the job when a kept item has no
        observed value in a run; 'flag' instead sets such runs aside in
        :attr:`failed_runs` and prepares the others."""
        self.panel = panel
        self.keys = list(keys)
        self.imputer = imputer
        self.on_empty_item = on_empty_item
        self._cache: dict[str, DataFrame] = {}

    def _get(self, name, fn):
        if name not in self._cache:
            self._cache[name] = fn()
        return self._cache[name]

    @property
    def params(self) -> DataFrame:
        return self._get("params", lambda: run_params(self.panel, self.keys))

    @property
    def columns(self) -> DataFrame:
        return self._get("columns", lambda: drop_sparse_columns(self.panel, self.keys))

    @property
    def row_flags(self) -> DataFrame:
        return self._get("row_flags", lambda: drop_sparse_rows(self.panel, self.keys, self.columns))

    @property
    def all_rows(self) -> DataFrame:
        return self._get("all_rows", lambda: store(self.row_flags.filter("kept").drop(
            "missing_items", "width", "kept")))

    @property
    def failed_runs(self) -> DataFrame:
        """Runs where a kept item has no observed value among surviving rows."""
        def build():
            rows = self.all_rows
            wanted = kept_items(rows, self.keys)
            seen = rows.select(*self.keys, F.explode(F.map_keys("items")).alias("item")).distinct()
            return wanted.join(seen, [*self.keys, "item"], "left_anti").select(
                *self.keys).distinct()
        return self._get("failed", build)

    @property
    def rows(self) -> DataFrame:
        if self.on_empty_item == "flag":
            return self._get("rows", lambda: self.all_rows.join(
                F.broadcast(self.failed_runs), self.keys, "left_anti"))
        return self.all_rows

    @property
    def imputer_fit(self) -> DataFrame:
        return self._get("fit", lambda: fit_price_imputer(self.rows, self.keys))

    @property
    def filled(self) -> DataFrame:
        if self.imputer == "median":
            return self._get("filled", lambda: store(impute_by_peer_median(self.rows, self.keys)))
        return self._get("filled", lambda: store(impute_by_price(self.rows, self.keys,
                                                                  self.imputer_fit)))

    @property
    def correlations(self) -> DataFrame:
        return self._get("corr", lambda: price_correlations(self.filled, self.keys))

    @property
    def selected(self) -> DataFrame:
        return self._get("selected", lambda: select_features(self.correlations, self.params,
                                                             self.keys))

    @property
    def normalized(self) -> DataFrame:
        return self._get("normalized", lambda: normalize_rows(self.filled, self.selected,
                                                              self.keys))


def preparation_sql(panel_sql: str, col_allowed: float = DEFAULT_COL_ALLOWED,
                    row_allowed: float = DEFAULT_ROW_ALLOWED,
                    nlarge: int = DEFAULT_NLARGE) -> dict[str, str]:
    """Reference SQL (DuckDB) for every preparation stage over one universe key."""
    u = "snapshot_id, universe"
    base = f"""
p AS ({panel_sql}),
ru AS (SELECT {u}, count(*) AS rows FROM p GROUP BY ALL),
pres AS (SELECT {u}, item, count(*) AS present
         FROM (SELECT {u}, unnest(map_keys(items)) AS item FROM p) GROUP BY ALL),
mp AS (SELECT pres.snapshot_id, pres.universe, item, rows - present AS missing, rows
       FROM pres JOIN ru USING ({u})),
sc AS (SELECT *, NOT (missing > rows * {col_allowed}) AS kept FROM mp),
kl AS (SELECT {u}, list(item ORDER BY item) AS kept_items FROM sc WHERE kept GROUP BY ALL),
sr AS (SELECT p.*, coalesce(kl.kept_items, []) AS ki,
         len(list_filter(coalesce(kl.kept_items, []), lambda k: NOT map_contains(p.items, k)))::INT
           AS missing_items,
         (len(coalesce(kl.kept_items, [])) + 2)::INT AS width
       FROM p LEFT JOIN kl USING ({u})),
srk AS (SELECT *, NOT (missing_items > width * {row_allowed}) AS kept FROM sr),
surv AS (SELECT * FROM srk WHERE kept),
kk AS (SELECT DISTINCT {u}, unnest(kept_items) AS item FROM kl),
obs AS (SELECT o.* FROM (SELECT {u}, price, unnest(map_keys(items)) AS item,
                           unnest(map_values(items)) AS value FROM surv) o
        SEMI JOIN kk USING ({u}, item)),
fit AS (SELECT {u}, item, count(*) AS n_obs,
          CASE WHEN var_pop(price) > 0 THEN covar_pop(value, price) / var_pop(price) ELSE 0 END AS slope,
          CASE WHEN var_pop(price) > 0 THEN avg(value) - covar_pop(value, price) / var_pop(price) * avg(price)
               ELSE avg(value) END AS intercept
        FROM obs GROUP BY ALL),
fl AS (SELECT s.snapshot_id, s.universe, s.company_id, s.report_seq, s.price, k.item,
         coalesce(map_extract_value(s.items, k.item), trunc(f.intercept + f.slope * s.price)) AS v
       FROM surv s JOIN kk k USING ({u}) JOIN fit f USING ({u}, item)),
cr AS (SELECT {u}, item,
         CASE WHEN count(*) >= 2 AND var_pop(v) > 0 AND var_pop(price) > 0
              THEN least(1.0, abs(covar_pop(v, price) / sqrt(var_pop(v) * var_pop(price)))) END AS correlation
       FROM fl GROUP BY ALL),
sel AS (SELECT * FROM (SELECT {u}, item, correlation, row_number() OVER (PARTITION BY {u}
          ORDER BY round(correlation, 10) DESC NULLS LAST, item) AS rank FROM cr)
        WHERE rank <= {nlarge} - 1),
raw AS (SELECT fl.snapshot_id, fl.universe, fl.company_id, fl.report_seq, fl.price,
          list(fl.v ORDER BY sel.rank) AS raw
        FROM fl JOIN sel USING ({u}, item) GROUP BY ALL),
nr AS (SELECT {u}, company_id, report_seq, price,
         CASE WHEN sqrt(list_sum(list_transform(raw, lambda x: x * x))) > 0
              THEN list_transform(raw, lambda x: x / sqrt(list_sum(list_transform(raw, lambda y: y * y))))
              ELSE raw END AS features FROM raw),
sp AS (SELECT *, row_number() OVER (PARTITION BY {u}, company_id ORDER BY report_seq DESC) AS r,
         max(report_seq) OVER (PARTITION BY {u}, company_id) AS newest,
         count(*) OVER (PARTITION BY {u}, company_id) AS n FROM nr)
"""
    w = f"WITH {base}"
    return {
        "missing_profile": f"{w} SELECT * FROM mp",
        "drop_sparse_columns": f"{w} SELECT {u}, item, missing, rows, kept FROM sc",
        "drop_sparse_rows": f"{w} SELECT {u}, company_id, report_seq, missing_items, width, kept FROM srk",
        "fit_price_imputer": f"{w} SELECT {u}, item, slope, intercept, n_obs FROM fit",
        "impute_by_price": f"""{w} SELECT {u}, company_id, report_seq, price,
            map_from_entries(list((item, v) ORDER BY item)) AS values FROM fl GROUP BY ALL""",
        "price_correlations": f"{w} SELECT * FROM cr",
        "select_features": f"{w} SELECT {u}, rank::INT AS rank, item, correlation FROM sel",
        "normalize_rows": f"{w} SELECT * FROM nr",
        "prepare_training_sets": f"""{w} SELECT {u}, company_id, report_seq, price, features,
            CASE WHEN r = 1 THEN 'test' ELSE 'train' END AS split FROM sp
            WHERE newest <> 1 AND (r > 1 OR n > 1)""",
        "latest_report": f"""{w} SELECT {u}, company_id, report_seq, report_date, price FROM (
            SELECT *, row_number() OVER (PARTITION BY {u}, company_id ORDER BY report_seq DESC) AS rr
            FROM surv) WHERE rr = 1""",
    }
