import datetime

from fairvalue.operators import  screen
from fairvalue.sources import ledgers
from fairvalue.sources.tables import Tables
from tests.conftest import assert_same


def test_coerce_prices(spark, sf_dir, duck):
    t = Tables(spark, sf_dir)
    assert_same(screen.coerce_prices(t.predicted_prices), duck, screen.COERCE_PRICES_SQL)


def test_screen_metrics(spark, sf_dir, duck):
    t = Tables(spark, sf_dir)
    assert_same(screen.screen_metrics(t.predicted_prices), duck, screen.SCREEN_METRICS_SQL)


def test_price_ceiling(spark, sf_dir, duck):
    t = Tables(spark, sf_dir)
    assert_same(screen.price_ceiling(t.predicted_prices), duck, screen.PRICE_CEILING_SQL)


def test_top_lists(spark, sf_dir, duck):
    t = Tables(spark, sf_dir)
    assert_same(screen.top_n_screen(t.predicted_prices), duck, screen.TOP_N_SCREEN_SQL)
    assert_same(screen.top_longs(t.predicted_prices), duck, screen.TOP_LONGS_SQL)
    assert_same(screen.top_shorts(t.predicted_prices), duck, screen.TOP_SHORTS_SQL)


def test_export_screen(spark, sf_dir, duck):
    t = Tables(spark, sf_dir)
    assert_same(screen.export_screen(t.predicted_prices), duck, screen.EXPORT_SCREEN_SQL)


def test_find_and_rank(spark, sf_dir, duck):
    t = Tables(spark, sf_dir)
    first = duck.execute("SELECT ticker FROM predicted_prices ORDER BY row_index LIMIT 1").fetchall()[0][0]
    q = " " + first.lower()
    found = screen.find_ticker(t.predicted_prices, q).collect()
    assert len(found) == 1
    rank = screen.ticker_rank(t.predicted_prices, q).collect()
    exported = screen.export_screen(t.predicted_prices, min_price=-1e300).collect()
    assert rank[0]["row_index"] == found[0]["row_index"]
    assert screen.find_ticker(t.predicted_prices, "no such ticker").count() == 0
    assert screen.ticker_rank(t.predicted_prices, "no such ticker").count() == 0
    # Unfiltered order: the position must match a full sort of all rows with a price.
    pos = {r["row_index"]: r["position"] for r in exported}
    if found[0]["current_price"] is not None:
        assert rank[0]["position"] == pos[found[0]["row_index"]]


def test_ledgers(spark, sf_dir, duck):
    t = Tables(spark, sf_dir)
    assert_same(ledgers.parse_trade_ledgers(t.trade_ledgers), duck, ledgers.PARSE_TRADE_LEDGERS_SQL)
    assert_same(ledgers.ledger_returns(t.trade_ledgers), duck, ledgers.LEDGER_RETURNS_SQL)
