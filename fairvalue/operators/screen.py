"""Screening queries over the predictions file: metrics, filters, top-k, lookups.

The predictions file holds one row per scored company with prices as text.
Everything here is projection, filter, sort and limit; ties in every order
are broken by ticker, then row_index, so results are deterministic.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fairvalue.functions.numeric import parse_decimal_text, round_half_even
from fairvalue.functions.ordering import ordered_scan


def coerce_prices(predictions: DataFrame) -> DataFrame:
    """Price text to doubles: trimmed plain decimal numbers only, else NULL."""
    return predictions.select(
        "row_index", "ticker", "name",
        parse_decimal_text("current_price").alias("current_price"),
        parse_decimal_text("predicted_price").alias("predicted_price"),
    )


def screen_metrics(predictions: DataFrame) -> DataFrame:
    """Upside, direction and valuation label per company, as displayed.

    Labels come from the unrounded percent upside; the displayed numbers are
    rounded half-to-even on x * 100.
    """
    return metrics_from_numbers(coerce_prices(predictions))


def metrics_from_numbers(df: DataFrame) -> DataFrame:
    """Screen metrics of rows with numeric current and predicted prices."""
    cur, pred = F.col("current_price"), F.col("predicted_price")
    upside = pred - cur
    pct = F.when(cur > 0, upside / cur * 100)
    direction = (F.when(pct > 0, "Long").when(pct < 0, "Short").otherwise("Neutral"))
    valuation = (F.when(pct.isNull(), "N/A").when(pct > 5, "Undervalued")
                 .when(pct < -5, "Overvalued").otherwise("Fairly Valued"))
    return df.select(
        "row_index", "ticker", "name",
        round_half_even(cur).alias("current_price"),
        round_half_even(pred).alias("predicted_price"),
        round_half_even(upside).alias("upside"),
        round_half_even(pct).alias("upside_pct"),
        round_half_even(F.abs(upside)).alias("abs_upside"),
        round_half_even(F.abs(pct)).alias("abs_upside_pct"),
        direction.alias("direction"),
        valuation.alias("valuation"),
    )


def price_ceiling(predictions: DataFrame) -> DataFrame:
    """Upper bound of the minimum-price slider: max rounded price, at least 1."""
    return screen_metrics(predictions).agg(
        F.greatest(F.lit(1.0), F.max("current_price")).alias("ceiling"))


def _sort_key(metric: str, by_magnitude: bool) -> Column:
    if metric not in ("upside_pct", "upside"):
        raise ValueError(f"unknown screen metric {metric!r}")
    key = F.col(metric)
    return F.abs(key) if by_magnitude else key


def screen_order(metric: str = "upside_pct", by_magnitude: bool = True) -> list[Column]:
    return [_sort_key(metric, by_magnitude).desc_nulls_last(),
            F.col("ticker").asc(), F.col("row_index").asc()]


def filter_screen(metrics: DataFrame, min_price: float = 1.0,
                  direction: str = "All") -> DataFrame:
    if direction not in ("All", "Long", "Short"):
        raise ValueError(f"unknown direction {direction!r}")
    out = metrics.filter(F.col("current_price") >= F.lit(float(min_price)))
    if direction != "All":
        out = out.filter(F.col("direction") == direction)
    return out


def _ranked_head(df: DataFrame, order: list[Column], n: int) -> DataFrame:
    """First n rows in ``order`` with rank 1..n.

    The sort+limit runs as a top-k (TakeOrderedAndProject); the rank window
    then sees at most n rows.
    """
    head = df.orderBy(*order).limit(n)
    return head.withColumn("rank", F.row_number().over(Window.orderBy(*order)))


TOP_COLUMNS = ["rank", "row_index", "ticker", "current_price", "predicted_price",
               "upside_pct", "direction"]


def top_n_screen(predictions: DataFrame, min_price: float = 1.0, direction: str = "All",
                 metric: str = "upside_pct", by_magnitude: bool = True,
                 n: int = 10) -> DataFrame:
    """First n companies after the price and direction filters."""
    if not 1 <= n:
        raise ValueError("n must be positive")
    df = filter_screen(screen_metrics(predictions), min_price, direction)
    return _ranked_head(df, screen_order(metric, by_magnitude), n).select(*TOP_COLUMNS)


def top_longs(predictions: DataFrame, n: int = 10, min_price: float = 1.0) -> DataFrame:
    """The n most undervalued companies by (rounded) percent upside."""
    df = screen_metrics(predictions).filter(
        (F.col("upside_pct") > 0) & (F.col("current_price") >= F.lit(float(min_price))))
    order = [F.col("upside_pct").desc(), F.col("ticker").asc(), F.col("row_index").asc()]
    return _ranked_head(df, order, n).select(*TOP_COLUMNS)


def top_shorts(predictions: DataFrame, n: int = 10, min_price: float = 1.0) -> DataFrame:
    """The n most overvalued companies by (rounded) percent downside."""
    df = screen_metrics(predictions).filter(
        (F.col("upside_pct") < 0) & (F.col("current_price") >= F.lit(float(min_price))))
    order = [F.abs("upside_pct").desc(), F.col("ticker").asc(), F.col("row_index").asc()]
    return _ranked_head(df, order, n).select(*TOP_COLUMNS)


def _normalized_query(query: str) -> str:
    return query.strip().upper()


def find_ticker(predictions: DataFrame, query: str) -> DataFrame:
    """First row (lowest row_index) whose upper-cased ticker equals the query."""
    q = _normalized_query(query)
    df = screen_metrics(predictions).filter(F.upper("ticker") == F.lit(q))
    return df.orderBy("row_index").limit(1).select(
        "row_index", "ticker", "name", "current_price", "predicted_price",
        "upside_pct", "direction", "valuation")


def ticker_rank(predictions: DataFrame, query: str, metric: str = "upside_pct",
                by_magnitude: bool = True) -> DataFrame:
    """1 + the number of rows ordered before the looked-up row, unfiltered.

    The target (at most one row) is joined to every row by a broadcast
    equi-join on a constant key, and a single aggregate counts the rows that
    sort ahead of it; there is no global window.
    """
    metrics = screen_metrics(predictions).withColumn("_k", _sort_key(metric, by_magnitude))
    q = _normalized_query(query)
    target = (metrics.filter(F.upper("ticker") == F.lit(q)).orderBy("row_index").limit(1)
              .select(F.lit(1).alias("_j"), F.col("row_index").alias("t_row"),
                      F.col("ticker").alias("t_ticker"), F.col("_k").alias("t_k")))
    k, tk = F.col("_k"), F.col("t_k")
    key_before = (k.isNotNull() & (tk.isNull() | (k > tk)))
    same_key = k.eqNullSafe(tk)
    tie_before = (F.col("ticker") < F.col("t_ticker")) | (
        (F.col("ticker") == F.col("t_ticker")) & (F.col("row_index") < F.col("t_row")))
    before = key_before | (same_key & tie_before)
    joined = metrics.withColumn("_j", F.lit(1)).join(F.broadcast(target), "_j")
    counted = joined.groupBy("t_row", "t_ticker").agg(
        F.count_if(before).alias("_before"))
    return counted.select(
        F.col("t_row").alias("row_index"), F.col("t_ticker").alias("ticker"),
        (F.col("_before") + 1).cast("bigint").alias("position"),
        ((F.col("_before") + 1) <= 10).alias("in_top10"))


EXPORT_COLUMNS = ["position", "row_index", "ticker", "name", "current_price",
                  "predicted_price", "upside", "upside_pct", "abs_upside",
                  "abs_upside_pct", "direction", "valuation"]


def export_screen(predictions: DataFrame, min_price: float = 1.0, direction: str = "All",
                  metric: str = "upside_pct", by_magnitude: bool = True) -> DataFrame:
    """Every filtered row in screen order, numbered from 1."""
    df = filter_screen(screen_metrics(predictions), min_price, direction)
    df = df.withColumn("_k", _sort_key(metric, by_magnitude))
    order = [F.col("_k").desc_nulls_last(), F.col("ticker").asc(), F.col("row_index").asc()]
    return ordered_scan(df, order, position="position").select(*EXPORT_COLUMNS)


def write_screen(screen: DataFrame, path: str) -> None:
    """One CSV file with header, in position order; names quoted when needed."""
    (screen.orderBy("position").coalesce(1).write.mode("overwrite")
     .option("header", True).option("quoteAll", False).option("escape", '"')
     .options(ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False).csv(path))


# Reference SQL (DuckDB) over the raw tables, used by the tests.
SCREEN_METRICS_SQL = r"""
WITH c AS (
  SELECT row_index, ticker, name,
    CASE WHEN regexp_full_match(trim(current_price, ' '), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
         THEN TRY_CAST(trim(current_price, ' ') AS DOUBLE) END AS cur,
    CASE WHEN regexp_full_match(trim(predicted_price, ' '), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
         THEN TRY_CAST(trim(predicted_price, ' ') AS DOUBLE) END AS pred
  FROM predicted_prices),
m AS (SELECT *, pred - cur AS up, CASE WHEN cur > 0 THEN (pred - cur) / cur * 100 END AS pct FROM c)
SELECT row_index, ticker, name,
  round_even(cur * 100, 0) / 100 AS current_price,
  round_even(pred * 100, 0) / 100 AS predicted_price,
  round_even(up * 100, 0) / 100 AS upside,
  round_even(pct * 100, 0) / 100 AS upside_pct,
  round_even(abs(up) * 100, 0) / 100 AS abs_upside,
  round_even(abs(pct) * 100, 0) / 100 AS abs_upside_pct,
  CASE WHEN pct > 0 THEN 'Long' WHEN pct < 0 THEN 'Short' ELSE 'Neutral' END AS direction,
  CASE WHEN pct IS NULL THEN 'N/A' WHEN pct > 5 THEN 'Undervalued'
       WHEN pct < -5 THEN 'Overvalued' ELSE 'Fairly Valued' END AS valuation
FROM m
"""

COERCE_PRICES_SQL = r"""
SELECT row_index, ticker, name,
  CASE WHEN regexp_full_match(trim(current_price, ' '), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
       THEN TRY_CAST(trim(current_price, ' ') AS DOUBLE) END AS current_price,
  CASE WHEN regexp_full_match(trim(predicted_price, ' '), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
       THEN TRY_CAST(trim(predicted_price, ' ') AS DOUBLE) END AS predicted_price
FROM predicted_prices
"""

PRICE_CEILING_SQL = f"SELECT greatest(1.0, coalesce(max(current_price), 1.0)) AS ceiling FROM ({SCREEN_METRICS_SQL})"

TOP_N_SCREEN_SQL = f"""
SELECT row_number() OVER (ORDER BY abs(upside_pct) DESC NULLS LAST, ticker, row_index) AS rank,
  row_index, ticker, current_price, predicted_price, upside_pct, direction
FROM ({SCREEN_METRICS_SQL}) WHERE current_price >= 1
ORDER BY rank LIMIT 10
"""

TOP_LONGS_SQL = f"""
SELECT row_number() OVER (ORDER BY upside_pct DESC, ticker, row_index) AS rank,
  row_index, ticker, current_price, predicted_price, upside_pct, direction
FROM ({SCREEN_METRICS_SQL}) WHERE current_price >= 1 AND upside_pct > 0
ORDER BY rank LIMIT 10
"""

TOP_SHORTS_SQL = f"""
SELECT row_number() OVER (ORDER BY abs(upside_pct) DESC, ticker, row_index) AS rank,
  row_index, ticker, current_price, predicted_price, upside_pct, direction
FROM ({SCREEN_METRICS_SQL}) WHERE current_price >= 1 AND upside_pct < 0
ORDER BY rank LIMIT 10
"""

EXPORT_SCREEN_SQL = f"""
SELECT row_number() OVER (ORDER BY abs(upside_pct) DESC NULLS LAST, ticker, row_index) AS position,
  row_index, ticker, name, current_price, predicted_price, upside, upside_pct, abs_upside,
  abs_upside_pct, direction, valuation
FROM ({SCREEN_METRICS_SQL}) WHERE current_price >= 1
"""
