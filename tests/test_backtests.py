from threading import Barrier

from fairvalue.ml.fit import longest_first
from fairvalue.operators import splits
from fairvalue.plans import modeling

from tests.conftest import close, rows_of


def test_one_fit_gives_the_backtest_and_the_errors_of_separate_fits(spark, small_dir):
    configs = modeling.read_configs(spark, small_dir)
    ids = [r[0] for r in configs.filter("family = 'bayesian_ridge' and universe in ('Full_list', 'Finance')")
           .select("config_id").collect()]
    latest, _, errors = modeling.backtests(spark, small_dir, ids)
    found = rows_of(latest)
    assert found and close(tuple(found), tuple(rows_of(modeling.backtest_strategy(spark, small_dir, ids))))
    assert close(tuple(rows_of(errors)), tuple(rows_of(modeling.fit_and_evaluate(spark, small_dir, ids))))


def test_both_periods_worked_by_hand(spark):
    """Reports and predictions of three companies are made up; the budget of a trade is 10,000."""
    prices = {1: [10.0, 20.0, 40.0], 2: [100.0, 50.0, 80.0], 3: [7.0, 8.0]}
    rows = spark.createDataFrame([(1, 1, "U", company, seq, price) for company, found in prices.items() for seq, price in enumerate(found, 1)],
                                 "config_id long, snapshot_id long, universe string, company_id long, report_seq int, price double")
    predictions = spark.createDataFrame(
        [(1, 1, "U", 1, 2, 90.0), (1, 1, "U", 2, 2, 10.0), (1, 1, "U", 3, 1, 7.0), (1, 1, "U", 1, 1, 30.0), (1, 1, "U", 2, 1, 99.0)],
        "config_id long, snapshot_id long, universe string, company_id long, report_seq int, prediction double")
    settings = spark.createDataFrame([(1, 0.5, True)], "config_id long, price_discount double, allow_short boolean")
    latest, prior = (rows_of(modeling.backtest_totals(splits.entry_exit_pairs(split(rows, modeling.RUN), modeling.RUN), predictions, settings))
                     for split in (splits.restrict_to_trained, splits.holdout_split_prior_year))
    # Latest: long 500 shares of company 1 from 20 to 40, short 200 shares of company 2 from 50 to 80; company 3 is priced fairly.
    assert latest == [(1, 3, 2, 20000.0, 4000.0, 0.2, 0.2)]
    # One report earlier: long 1000 shares of company 1 from 10 to 20; company 3 has no earlier pair.
    assert prior == [(1, 2, 1, 10000.0, 10000.0, 1.0, 1.0)]


def test_families_are_fitted_side_by_side():
    both = Barrier(2, timeout=10)
    assert sorted(modeling.at_once(lambda family: both.wait(), ["neural_net", "elastic_net"])) == [0, 1]
    assert longest_first(["elastic_net", "row_boosting", "neural_net"]) == ["neural_net", "row_boosting", "elastic_net"]
