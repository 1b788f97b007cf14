"""Stored screener pages to ticker lists.

A crawl is the ordered pages of one screener grid (one sector, or ``All``).
Each grid row holds cells of class ``gcell-left`` in threes: company name,
ticker, country. The crawler fetched pages until a page added no new ticker,
so the last page usually repeats the one before it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fairvalue.functions.ordering import ordered_scan
from fairvalue.functions.text import div_elements, element_text, file_safe_name

GRID_CLASS = "gcell-left"
FULL_LIST = "Full_list"
WHOLE_MARKET_LABEL = "All"


def grid_cells(pages: DataFrame, css_class: str = GRID_CLASS) -> DataFrame:
    """All cells of a class per page: (page_id, cell_no, text), cell_no from 0.

    Cells are the ``div`` elements whose class attribute holds the class as a
    whole token, with all that is nested in them. Numbering follows document order
    and needs no window, as elements are extracted page by page.
    """
    cells = pages.select("page_id", F.posexplode(div_elements("html", css_class)).alias("cell_no", "element"))
    return cells.select("page_id", F.col("cell_no").cast("int"),
                        element_text("element").alias("text"))


def extract_grid_tickers(pages: DataFrame, css_class: str = GRID_CLASS, offset: int = 1,
                         stride: int = 3) -> DataFrame:
    """Cells n with n % stride == offset, as (page_id, cell_no, ticker)."""
    cells = grid_cells(pages, css_class)
    return cells.filter((F.col("cell_no") % stride) == offset).select(
        "page_id", "cell_no", F.col("text").alias("ticker"))


def _page_index(pages: DataFrame) -> DataFrame:
    return pages.select("page_id", "crawl_id", "universe", "page_no")


def stop_pages(pages: DataFrame, tickers: DataFrame) -> DataFrame:
    """First page of each crawl that adds no new ticker (or has none).

    A ticker is new on the page where it first appears, so a page adds
    nothing exactly when no ticker has it as its first page. Crawls that
    never stop get no row.
    """
    idx = _page_index(pages)
    tp = tickers.join(idx, "page_id")
    first = tp.groupBy("crawl_id", "ticker").agg(F.min("page_no").alias("first_page_no"))
    new_on = first.groupBy("crawl_id", F.col("first_page_no").alias("page_no")).agg(
        F.count(F.lit(1)).alias("new_tickers"))
    walk = idx.select("crawl_id", "page_no").distinct().join(
        new_on, ["crawl_id", "page_no"], "left")
    return walk.filter(F.col("new_tickers").isNull()).groupBy("crawl_id").agg(
        F.min("page_no").alias("stop_page_no"))


def _pages_before_stop(pages: DataFrame, stops: DataFrame) -> DataFrame:
    idx = _page_index(pages).join(stops, "crawl_id", "left")
    return idx.filter(F.col("stop_page_no").isNull() |
                      (F.col("page_no") < F.col("stop_page_no")))


def collect_universe(pages: DataFrame, css_class: str = GRID_CLASS, offset: int = 1,
                     stride: int = 3) -> DataFrame:
    """Distinct tickers of each crawl up to its stop page, with first page."""
    tickers = extract_grid_tickers(pages, css_class, offset, stride)
    live = _pages_before_stop(pages, stop_pages(pages, tickers))
    tp = tickers.join(live, "page_id")
    return tp.groupBy("crawl_id", "ticker").agg(
        F.min("universe").alias("universe"),
        F.min("page_no").cast("int").alias("first_page_no"),
    ).select("crawl_id", "universe", "ticker", "first_page_no")


def grid_rows(pages: DataFrame, css_class: str = GRID_CLASS) -> DataFrame:
    """Complete grid rows (name, ticker, country) of pages before the stop."""
    cells = grid_cells(pages, css_class)
    tickers = cells.filter(F.col("cell_no") % 3 == 1).select(
        "page_id", "cell_no", F.col("text").alias("ticker"))
    live = _pages_before_stop(pages, stop_pages(pages, tickers))
    rows = cells.groupBy("page_id", (F.col("cell_no") / 3).cast("int").alias("grid_row")).agg(
        F.count(F.lit(1)).alias("n_cells"),
        F.max(F.when(F.col("cell_no") % 3 == 0, F.col("text"))).alias("name"),
        F.max(F.when(F.col("cell_no") % 3 == 1, F.col("text"))).alias("ticker"),
        F.max(F.when(F.col("cell_no") % 3 == 2, F.col("text"))).alias("country"),
    ).filter(F.col("n_cells") == 3)
    return rows.join(live, "page_id").withColumn("ticker_cell_no", F.col("grid_row") * 3 + 1)


def universe_label(crawl_label):
    """Crawl label, with the whole-market crawl named Full_list."""
    return F.when(crawl_label == WHOLE_MARKET_LABEL, F.lit(FULL_LIST)).otherwise(crawl_label)


def filter_universe(pages: DataFrame, country: str = "US", css_class: str = GRID_CLASS) -> DataFrame:
    """Companies of one country per crawl, name from the first occurrence."""
    rows = grid_rows(pages, css_class).filter(F.col("country") == F.lit(country))
    first = F.struct("page_no", "ticker_cell_no")
    return rows.groupBy(universe_label(F.col("universe")).alias("universe"), "ticker").agg(
        F.min_by("name", first).alias("name"))


def list_file_name(universe):
    """File name of a universe's ticker list."""
    return F.when(universe == WHOLE_MARKET_LABEL, F.lit(f"{FULL_LIST}.csv")).when(
        universe == FULL_LIST, F.lit(f"{FULL_LIST}.csv")).otherwise(
        F.concat(file_safe_name(universe), F.lit(".csv")))


def collect_universe_lists(pages: DataFrame, country: str = "US",
                           css_class: str = GRID_CLASS) -> DataFrame:
    """One row per (list_file, ticker) with its company id in the list.

    Ids number the tickers of a list from 1 by first page, then cell; they
    depend only on the stored pages, so reruns reproduce them.
    """
    rows = grid_rows(pages, css_class).filter(F.col("country") == F.lit(country))
    per = rows.groupBy(list_file_name(F.col("universe")).alias("list_file"), "ticker").agg(
        F.min(F.struct("page_no", "ticker_cell_no")).alias("first"))
    per = per.select("list_file", "ticker", F.col("first.page_no").alias("p"),
                     F.col("first.ticker_cell_no").alias("c"))
    numbered = ordered_scan(per, [F.col("p").asc(), F.col("c").asc(), F.col("ticker").asc()],
                            position="company_id", partition_by=["list_file"])
    return numbered.select("list_file", F.col("company_id").cast("bigint"), "ticker")
