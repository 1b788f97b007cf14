"""Stored trade ledgers: typed trade rows and per-file returns.

Ledger numbers were written as decorated text ('[43.]', 'tensor([[18.16]])',
'-28.39%'); a footer line 'Total Current Profit:' is followed by a line
holding the printed mean, with a decimal comma ('-11,21%').
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fairvalue.functions.numeric import PLAIN_NUMBER, round_half_away
from fairvalue.operators.quotes import CURRENT_QUOTES_SQL

FOOTER_LABEL = "Total Current Profit:"


def strip_decorations(c: Column | str) -> Column:
    """Remove 'tensor(', '[', ']', ')', '%' and blanks, then parse."""
    c = F.col(c) if isinstance(c, str) else c
    t = F.replace(c, F.lit("tensor("), F.lit(""))
    t = F.regexp_replace(t, r"[\[\])% ]", "")
    return F.when(t.rlike(PLAIN_NUMBER), t.try_cast("double"))


def parse_trade_ledgers(ledgers: DataFrame) -> DataFrame:
    rows = ledgers.filter(F.col("action").isin("Buy", "Sell"))
    return rows.select(
        "ledger_file", "line_no", "action", "ticker",
        strip_decorations("data_price").alias("data_price"),
        strip_decorations("predicted_price").alias("predicted_price"),
        strip_decorations("price_discount").alias("discount_pct"),
        strip_decorations("current_price").alias("current_price"),
        strip_decorations("current_profit").alias("profit_pct"),
    )


def printed_footer(ledgers: DataFrame) -> DataFrame:
    """Printed mean per ledger: the action text of the line after the label."""
    marks = ledgers.filter(F.col("action") == FOOTER_LABEL).select(
        "ledger_file", (F.col("line_no") + 1).alias("line_no"))
    values = marks.join(ledgers.select("ledger_file", "line_no", "action"),
                        ["ledger_file", "line_no"])
    text = F.replace(F.regexp_replace(F.trim("action"), "%", ""), F.lit(","), F.lit("."))
    parsed = F.when(text.rlike(PLAIN_NUMBER), text.try_cast("double"))
    return values.groupBy("ledger_file").agg(F.min(parsed).alias("printed_pct"))


def ledger_returns(ledgers: DataFrame) -> DataFrame:
    files = ledgers.select("ledger_file").distinct()
    trades = parse_trade_ledgers(ledgers).groupBy("ledger_file").agg(
        F.count(F.lit(1)).alias("positions"), F.avg("profit_pct").alias("mean_profit_pct"))
    out = files.join(trades, "ledger_file", "left").join(
        printed_footer(ledgers), "ledger_file", "left")
    return out.select(
        "ledger_file", F.coalesce("positions", F.lit(0)).cast("bigint").alias("positions"),
        "mean_profit_pct", "printed_pct",
        (F.col("mean_profit_pct") - F.col("printed_pct")).alias("difference"))


def revalue(ledgers: DataFrame, quotes: DataFrame) -> DataFrame:
    """Every stored trade at the current price of exactly its ticker, with the profit to date.

    Without a quote the ledger's own price stays (``repriced`` is false). The
    profit, in percent to two places, is NULL where a price is missing or 0.
    """
    now = quotes.select("ticker", F.col("current_price").alias("quote"))
    rows = parse_trade_ledgers(ledgers).join(now, "ticker", "left").withColumn(
        "current_price", F.coalesce("quote", "current_price"))
    bought = F.col("action") == "Buy"
    gain = F.when(bought, F.try_divide("current_price", "data_price")).otherwise(
        F.try_divide("data_price", "current_price"))
    return rows.select("ledger_file", "line_no", "action", "ticker", "data_price", "current_price",
                       F.col("quote").isNotNull().alias("repriced"),
                       round_half_away((gain - 1) * 100).alias("profit_pct"))


def write_revalued(rows: DataFrame, path: str) -> None:
    """Each ledger as CSV in its own folder: trades in their order, then two lines with the mean profit."""
    footer = rows.groupBy("ledger_file").agg(
        F.max("line_no").alias("last"), F.round(F.avg("profit_pct"), 2).alias("mean"))
    mean = F.concat(F.coalesce(F.col("mean").cast("string"), F.lit("0.0")), F.lit("%"))
    lines = footer.select("ledger_file", F.posexplode(F.array(F.lit(FOOTER_LABEL), mean)).alias("n", "action"), "last")
    trades = rows.select(
        "ledger_file", "line_no", "action", "ticker", "data_price", "current_price",
        F.concat(F.col("profit_pct").cast("string"), F.lit("%")).alias("current_profit"))
    order = ["ledger_file", "line_no"]
    (trades.unionByName(lines.select("ledger_file", (F.col("last") + F.col("n") + 1).alias("line_no"), "action"),
                        allowMissingColumns=True)
     .repartitionByRange(*order).sortWithinPartitions(*order).drop("line_no")
     .write.mode("overwrite").partitionBy("ledger_file").option("header", True).options(ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False).csv(path))


_NUM = r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?"


def _strip_sql(c: str) -> str:
    t = f"regexp_replace(replace({c}, 'tensor(', ''), '[\\[\\])% ]', '', 'g')"
    return f"CASE WHEN regexp_full_match({t}, '{_NUM}') THEN TRY_CAST({t} AS DOUBLE) END"


PARSE_TRADE_LEDGERS_SQL = f"""
SELECT ledger_file, line_no, action, ticker,
  {_strip_sql('data_price')} AS data_price,
  {_strip_sql('predicted_price')} AS predicted_price,
  {_strip_sql('price_discount')} AS discount_pct,
  {_strip_sql('current_price')} AS current_price,
  {_strip_sql('current_profit')} AS profit_pct
FROM trade_ledgers WHERE action IN ('Buy', 'Sell')
"""

LEDGER_RETURNS_SQL = f"""
WITH p AS ({PARSE_TRADE_LEDGERS_SQL}),
f AS (SELECT l.ledger_file,
        min(CASE WHEN regexp_full_match(replace(replace(trim(v.action), '%', ''), ',', '.'), '{_NUM}')
            THEN TRY_CAST(replace(replace(trim(v.action), '%', ''), ',', '.') AS DOUBLE) END) AS printed_pct
      FROM trade_ledgers l JOIN trade_ledgers v
        ON v.ledger_file = l.ledger_file AND v.line_no = l.line_no + 1
      WHERE l.action = 'Total Current Profit:' GROUP BY 1),
t AS (SELECT ledger_file, count(*) AS positions, avg(profit_pct) AS mean_profit_pct FROM p GROUP BY 1)
SELECT d.ledger_file, coalesce(t.positions, 0) AS positions, t.mean_profit_pct, f.printed_pct,
       t.mean_profit_pct - f.printed_pct AS difference
FROM (SELECT DISTINCT ledger_file FROM trade_ledgers) d
LEFT JOIN t USING (ledger_file) LEFT JOIN f USING (ledger_file)
"""

REVALUE_LEDGERS_SQL = f"""
WITH t AS (SELECT p.ledger_file, p.line_no, p.action, p.ticker, p.data_price,
             coalesce(q.current_price, p.current_price) AS current_price,
             q.current_price IS NOT NULL AS repriced
           FROM ({PARSE_TRADE_LEDGERS_SQL}) p LEFT JOIN ({CURRENT_QUOTES_SQL}) q USING (ticker))
SELECT *, round((CASE WHEN action = 'Buy' THEN current_price / nullif(data_price, 0)
                 ELSE data_price / nullif(current_price, 0) END - 1) * 100, 2) AS profit_pct
FROM t
"""
