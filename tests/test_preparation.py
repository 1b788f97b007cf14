import pytest
from pyspark.sql import functions as F

from fairvalue.operators import prepare as PR
from fairvalue.operators import splits as SP
from fairvalue.plans import panel_jobs as J
from tests.conftest import assert_same


def test_build_panel_matches_sql(spark, sf_dir, duck):
    assert_same(J.build_panel(spark, sf_dir), duck, J.BUILD_PANEL_SQL)


@pytest.mark.parametrize("name", ["missing_profile", "drop_sparse_columns", "drop_sparse_rows",
                                  "fit_price_imputer", "impute_by_price", "price_correlations",
                                  "select_features", "normalize_rows", "prepare_training_sets",
                                  "latest_report"])
def test_preparation_stage(spark, sf_dir, duck, name):
    assert_same(getattr(J, name)(spark, sf_dir), duck, J.PREPARATION_SQL[name], tol=1e-6)


def test_attach_quotes(spark, sf_dir, duck):
    assert_same(J.attach_quotes(spark, sf_dir), duck, J.ATTACH_QUOTES_SQL)


def _rows(spark, data):
    return spark.createDataFrame(
        [(1, "U", c, s, p, items) for c, s, p, items in data],
        "snapshot_id bigint, universe string, company_id bigint, report_seq int, price double, "
        "items map<string,double>")


def test_sparse_hand_case(spark):
    # Four rows; a missing in rows 1-2, b in 1-3, c in 1; thresholds 0.5 and 0.25.
    data = [(1, 1, 1.0, {}), (2, 1, 2.0, {"c": 1.0}),
            (3, 1, 3.0, {"a": 1.0, "c": 1.0}), (4, 1, 4.0, {"a": 1.0, "b": 1.0, "c": 1.0})]
    panel = PR.with_params(_rows(spark, data), PR.UNIVERSE, {"col_allowed": 0.5, "row_allowed": 0.25})
    prep = PR.Preparation(panel)
    kept_cols = sorted(r["item"] for r in prep.columns.filter("kept").collect())
    assert kept_cols == ["a", "c"]
    dropped_rows = [r["company_id"] for r in prep.row_flags.filter(~F.col("kept")).collect()]
    assert dropped_rows == [1]


def test_impute_hand_case(spark):
    data = [(1, 1, 1.0, {"x": 1.0}), (2, 1, 3.0, {"x": -2.0}), (3, 1, 2.0, {}), (4, 1, 4.0, {})]
    panel = PR.with_params(_rows(spark, data), PR.UNIVERSE, {"col_allowed": 0.9, "row_allowed": 0.9})
    prep = PR.Preparation(panel)
    vals = {r["company_id"]: r["values"]["x"] for r in prep.filled.collect()}
    assert vals == {1: 1.0, 2: -2.0, 3: 0.0, 4: -3.0}


def test_normalize_hand_case(spark):
    df = spark.createDataFrame([([3.0, 4.0],), ([0.0, 0.0],)], "v array<double>")
    got = [r[0] for r in PR.l2_normalize(df, "v", "u").select("u").collect()]
    assert got == [[0.6, 0.8], [0.0, 0.0]]


def test_split_hand_cases(spark):
    keys = [(1, 1), (2, 3), (3, 2), (3, 1), (4, 4), (4, 2), (4, 1)]
    rows = _rows(spark, [(c, s, 10.0 * c + s, {}) for c, s in keys])
    def lab(df):
        return sorted((r["company_id"], r["report_seq"], r["split"]) for r in df.collect())
    assert lab(SP.holdout_split(rows)) == [(2, 3, "test"), (3, 1, "train"), (3, 2, "test"),
                                           (4, 1, "train"), (4, 2, "train"), (4, 4, "test")]
    assert lab(SP.restrict_to_trained(rows)) == [(3, 1, "train"), (3, 2, "test"),
                                                 (4, 1, "train"), (4, 2, "train"), (4, 4, "test")]
    assert lab(SP.holdout_split_prior_year(rows)) == [(4, 1, "train"), (4, 2, "test")]
    flags = {r["company_id"]: r["kept"] for r in SP.drop_first_report_only(rows).collect()}
    assert flags == {1: False, 2: True, 3: True, 4: True}
    pairs = sorted((r["company_id"], r["entry_seq"], r["exit_seq"])
                   for r in SP.entry_exit_pairs(SP.restrict_to_trained(rows)).collect())
    assert pairs == [(3, 1, 2), (4, 2, 4)]


def _brute_peer_median(data, kept):
    """Per row and kept item: observed, else band median, else run median."""
    import math
    import statistics

    def band(p):
        return math.floor(math.log2(p))

    def med(vals):
        vals = [v for v in vals if v is not None]
        return statistics.median(vals) if vals else None

    out = {}
    for c, _, p, items in data:
        filled = {}
        for k in kept:
            v = items.get(k)
            if v is None:
                v = med([i.get(k) for _, _, q, i in data if band(q) == band(p)])
            if v is None:
                v = med([i.get(k) for _, _, _, i in data])
            filled[k] = v
        out[c] = filled
    return out


def test_peer_median_matches_brute_force(spark):
    # Bands 0 (price 1-2), 1 (2-4) and 3 (8-16). Item b is absent from band 3,
    # so those rows fall back to the run median; one value is NULL; company 6
    # repeats company 5's price; company 7 has no items at all.
    data = [(1, 1, 1.0, {"a": 1.0, "b": 10.0}), (2, 1, 1.5, {"a": 3.0, "b": None}),
            (3, 1, 2.5, {"a": 5.0, "b": 20.0}), (4, 1, 3.0, {"b": 40.0}),
            (5, 1, 9.0, {"a": 8.0}), (6, 1, 9.0, {"a": 2.0}), (7, 1, 12.0, {})]
    panel = PR.with_params(_rows(spark, data), PR.UNIVERSE,
                           {"col_allowed": 0.9, "row_allowed": 0.9})
    prep = PR.Preparation(panel, imputer="median")
    kept = sorted(r["item"] for r in prep.columns.filter("kept").collect())
    assert kept == ["a", "b"]
    got = {r["company_id"]: dict(r["values"]) for r in prep.filled.collect()}
    assert got == _brute_peer_median(data, kept)


def test_rows_without_kept_items_stay(spark):
    rows = spark.createDataFrame(
        [(1, "U", 1, 1, 2.0, {"a": 1.0}, []), (1, "U", 2, 1, 3.0, {}, [])],
        "snapshot_id bigint, universe string, company_id bigint, report_seq int, price double, "
        "items map<string,double>, kept_items array<string>")
    filled = PR.impute_by_price(rows)
    assert [r["values"] for r in filled.collect()] == [{}, {}]
    chosen = spark.createDataFrame([], "snapshot_id bigint, universe string, rank int, item string, correlation double")
    assert [r["features"] for r in PR.normalize_rows(filled, chosen).collect()] == [[], []]


def test_medians_number_only_values_near_the_middle(spark, monkeypatch):
    import random
    import statistics

    draw = random.Random(3)
    groups = {"odd": [draw.lognormvariate(9, 2) - 5000 for _ in range(1001)],
              "even": [-draw.lognormvariate(9, 2) for _ in range(1000)],
              "same": [7.0] * 500, "halves": [-1.5] * 50 + [1e12] * 50, "two": [0.0, 3.0], "one": [0.1]}
    obs = spark.createDataFrame([(g, v) for g, values in groups.items() for v in [*values, None]],
                                "item string, value double")
    numbered = []

    def counted(rows, *args, **kwargs):
        numbered.append(rows.count())
        return scan(rows, *args, **kwargs)

    scan = PR.ordered_scan
    monkeypatch.setattr(PR, "ordered_scan", counted)
    got = {r["item"]: r["m"] for r in PR.group_medians(obs, ["item"], "m").collect()}
    assert got == {g: statistics.median(values) for g, values in groups.items()}
    assert sum(numbered) < 200
