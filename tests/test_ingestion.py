from pyspark.sql import functions as F
from fairvalue.sources import pages, universe
from fairvalue.sources.pages import grid_cells
from fairvalue.sources.tables import Tables
from tests.conftest import assert_same, rows_of


def test_extract_hand_page(spark):
    # Made-up screener markup for the test.
    html = ('<div class="gcell gcell-header">Ticker</div><div id="grid"><div role="row">'
            '<div class="gcell gcell-left"> Foo &amp; Bar </div>'
            '<div class="gcell  gcell-left x">\n  AB.C\n </div>'
            '<div class="gcell gcell-left">US</div>'
            '<div class="gcell gcell-lefty">no</div>'
            "<div class='gcell-left'>Caf&eacute;</div></div></div>")
    df = spark.createDataFrame([(1, 0, "All", 1, html)],
                               "page_id bigint, crawl_id bigint, universe string, page_no int, html string")
    cells = pages.grid_cells(df).orderBy("cell_no").collect()
    assert [c["text"] for c in cells] == ["Foo & Bar", "AB.C", "US", "Café"]
    t = pages.extract_grid_tickers(df).collect()
    assert [(r["cell_no"], r["ticker"]) for r in t] == [(1, "AB.C")]


def test_collect_universe_stops(spark):
    def page(pid, no, tickers):
        cells = "".join(f'<div class="gcell-left">N{t}</div><div class="gcell-left">{t}</div>'
                        f'<div class="gcell-left">US</div>' for t in tickers)
        return (pid, 7, "Finance", no, cells)
    df = spark.createDataFrame(
        [page(1, 1, ["A", "B"]), page(2, 2, ["C"]), page(3, 3, ["C"]), page(4, 4, ["D"])],
        "page_id bigint, crawl_id bigint, universe string, page_no int, html string")
    got = sorted((r["ticker"], r["first_page_no"]) for r in pages.collect_universe(df).collect())
    assert got == [("A", 1), ("B", 1), ("C", 2)]
    lists = pages.collect_universe_lists(df).orderBy("company_id").collect()
    assert [(r["list_file"], r["company_id"], r["ticker"]) for r in lists] == [
        ("Finance.csv", 1, "A"), ("Finance.csv", 2, "B"), ("Finance.csv", 3, "C")]


def test_collect_universe_real(spark, sf_dir):
    t = Tables(spark, sf_dir)
    cu = pages.collect_universe(t.listing_pages)
    assert cu.count() == cu.select("crawl_id", "ticker").distinct().count() > 0
    lists = pages.collect_universe_lists(t.listing_pages)
    per_file = lists.groupBy("list_file").agg(F.count("*").alias("n"), F.max("company_id").alias("m"),
                                              F.min("company_id").alias("lo"))
    for r in per_file.collect():
        assert r["n"] == r["m"] and r["lo"] == 1
    fu = pages.filter_universe(t.listing_pages)
    assert fu.filter("universe = 'Full_list'").count() > 0
    assert fu.count() == lists.count()


def test_read_universe_lists(spark, sf_dir, duck):
    t = Tables(spark, sf_dir)
    assert_same(universe.read_universe_lists(t.universe_lists), duck, universe.READ_UNIVERSE_LISTS_SQL)


def test_nested_and_long_cells(spark):
    # Made-up screener markup for the test.
    long = "x" * 200_000 + "<b>y</b>" * 20_000
    html = ('<div class="grid"><div class="gcell-left"><div>A<div>B</div></div>C</div><div class="gcell-leftish">no</div>'
            f'<div id=1 class="gcell-left">{long}</div><div class="gcell-left">US</div></div>')
    df = spark.createDataFrame([(1, html)], "page_id bigint, html string")
    cells = [r["text"] for r in pages.grid_cells(df).orderBy("cell_no").collect()]
    assert cells == ["ABC", "x" * 200_000 + "y" * 20_000, "US"]


def test_cells_of_any_depth_and_inside_each_other(spark):
    deep = "<div class='gcell-left'>" + "<div>" * 30 + "deep" + "</div>" * 31
    html = (f"<html><DIV id=1 class=\"b gcell-left\"> A<b>b</b></DIV>{deep}"
            "<div class='gcell-left'>out<div class='gcell-left'>in</div>er</div></div></div>"
            "<div data-class='gcell-left' class='x'>no</div><div-x class='gcell-left'>no</div-x><div\nclass = 'gcell-left'>open <i>end")
    stored = spark.createDataFrame([(1, html), (2, ""), (3, None), (4, "<div class='gcell-left'></div>")], "page_id long, html string")
    assert rows_of(grid_cells(stored)) == [
        (1, 0, "Ab"), (1, 1, "deep"), (1, 2, "outiner"), (1, 3, "in"), (1, 4, "open end"), (4, 0, "")]
