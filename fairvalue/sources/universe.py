"""Stored ticker-list files: one list per universe, header line first.

A company's id is its 1-based position among the ticker lines of its file;
universes are keyed by (snapshot_id, universe) everywhere downstream.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fairvalue.functions.ordering import ordered_scan

FULL_LIST = "Full_list"


def _trim_line(c):
    return F.regexp_replace(c, r"^[ \t\r]+|[ \t\r]+$", "")


def _header_label(c):
    t = F.regexp_replace(c, r"^ +| +$", "")
    return F.regexp_replace(t, r'^"(.*)"$', "$1")


def list_labels(lines: DataFrame) -> DataFrame:
    """Header label of every stored list file."""
    return lines.filter(F.col("line_no") == 1).groupBy("snapshot_id", "list_file").agg(
        F.min(_header_label(F.col("line"))).alias("label"))


def read_universe_lists(lines: DataFrame) -> DataFrame:
    """(snapshot_id, universe, company_id, ticker, label) from stored lines.

    Tickers are kept as text ('TRUE', 'NAN' and 'NULL' are symbols); blank
    lines are skipped without taking an id. Ids are assigned by a
    distributed ordered scan, so the whole-market list (the largest group)
    is not funnelled through a single task.
    """
    body = lines.filter(F.col("line_no") > 1).select(
        "snapshot_id", "list_file", "line_no", _trim_line(F.col("line")).alias("ticker"))
    body = body.filter(F.col("ticker") != "")
    numbered = ordered_scan(body, [F.col("line_no").asc()], position="company_id",
                            partition_by=["snapshot_id", "list_file"])
    out = numbered.join(list_labels(lines), ["snapshot_id", "list_file"], "left")
    return out.select(
        "snapshot_id",
        F.regexp_replace("list_file", r"\.csv$", "").alias("universe"),
        F.col("company_id").cast("bigint"), "ticker", "label")


def refresh_lists(stored_lines: DataFrame, fresh: DataFrame) -> DataFrame:
    """Newest stored lists merged with freshly collected ones (list_file, ticker).

    One row per (universe, ticker): ``kept`` if both have it or the universe was
    not crawled, ``new`` or ``gone`` otherwise. Stored tickers keep their lowest
    company id, new ones take the next numbers in byte order of ticker.
    """
    newest = stored_lines.agg(F.max("snapshot_id").alias("snapshot_id"))
    lists = read_universe_lists(stored_lines.join(F.broadcast(newest), "snapshot_id", "left_semi"))
    stored = lists.groupBy("universe", "ticker").agg(F.min("company_id").alias("company_id"))
    last = lists.groupBy("universe").agg(F.max("company_id").alias("last"))
    crawl = fresh.select(F.regexp_replace("list_file", r"\.csv$", "").alias("universe"), "ticker").distinct()
    crawled = crawl.select("universe").distinct().withColumn("crawled", F.lit(True))
    both = stored.join(crawl.withColumn("fresh", F.lit(True)), ["universe", "ticker"], "left").join(
        F.broadcast(crawled), "universe", "left")
    known = both.select("universe", "ticker", "company_id", F.when(
        F.col("fresh").isNotNull() | F.col("crawled").isNull(), "kept").otherwise("gone").alias("status"))
    new = ordered_scan(crawl.join(stored, ["universe", "ticker"], "left_anti"), [F.col("ticker").asc()],
                       position="place", partition_by=["universe"])
    return known.unionByName(new.join(F.broadcast(last), "universe", "left").select(
        "universe", "ticker", (F.coalesce("last", F.lit(0)) + F.col("place")).alias("company_id"),
        F.lit("new").alias("status"))).select("universe", "ticker", "company_id", "status")


def list_sector_mismatches(lists: DataFrame, profiles: DataFrame) -> DataFrame:
    """Tickers whose sector lists disagree with their profile sector.

    ``lists`` is :func:`read_universe_lists`; ``profiles`` is the current
    profile per ticker. Problems, first match only: 'no_sector_list' (only in
    the whole-market list), 'wrong_list' (profile sector not among the list
    labels), 'no_profile' (no profile or no sector).
    """
    sector_label = F.when(F.col("universe") != FULL_LIST, F.col("label"))
    per = lists.groupBy("snapshot_id", "ticker").agg(
        F.array_sort(F.collect_set(sector_label)).alias("list_labels"),
        F.count_if(F.col("universe") != FULL_LIST).alias("_in_sector"))
    joined = per.join(profiles.select("ticker", F.col("sector").alias("profile_sector")),
                      "ticker", "left")
    problem = (F.when(F.col("_in_sector") == 0, F.lit("no_sector_list"))
               .when(F.col("profile_sector").isNotNull() &
                     ~F.array_contains("list_labels", F.col("profile_sector")),
                     F.lit("wrong_list"))
               .when(F.col("profile_sector").isNull(), F.lit("no_profile")))
    return joined.select("snapshot_id", "ticker", problem.alias("problem"), "list_labels",
                         "profile_sector").filter(F.col("problem").isNotNull())


READ_UNIVERSE_LISTS_SQL = r"""
WITH h AS (SELECT snapshot_id, list_file,
             min(regexp_replace(regexp_replace(line, '^ +| +$', '', 'g'), '^"(.*)"$', '\1')) AS label
           FROM universe_lists WHERE line_no = 1 GROUP BY 1, 2),
b AS (SELECT snapshot_id, list_file, line_no,
        regexp_replace(line, '^[ \t\r]+|[ \t\r]+$', '', 'g') AS ticker
      FROM universe_lists WHERE line_no > 1)
SELECT b.snapshot_id, regexp_replace(b.list_file, '\.csv$', '') AS universe,
  row_number() OVER (PARTITION BY b.snapshot_id, b.list_file ORDER BY line_no) AS company_id,
  ticker, h.label
FROM b LEFT JOIN h USING (snapshot_id, list_file) WHERE ticker <> ''
"""
