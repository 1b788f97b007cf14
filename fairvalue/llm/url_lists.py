"""Judge each capture of a URL by the list entries that were in force when it was fetched.

Dated list entries become validity intervals, one for each stretch in which a pattern
is listed. Captures meet them in an as-of join on the pattern: intervals of a
pattern in a list never overlap, so a capture meets at most one of each.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def validity_intervals(entries: DataFrame) -> DataFrame:
    """Intervals in which each pattern is listed: list, pattern, valid_from, valid_to (exclusive, null if open).

    entries: list, pattern (a host, which covers its subdomains, or a host with the
    beginning of a path), action (`add` or `remove`), entry_date. Entries that
    change nothing make no new interval; of several at the same time a removal
    wins. Entries with a null in any column are left out.
    """
    pattern = F.regexp_replace(F.lower(F.trim("pattern")), "/+$", "")
    in_order = Window.partitionBy("list", "pattern").orderBy("entry_date")
    states = (entries.select("list", pattern.alias("pattern"), "entry_date", (F.lower("action") == "add").alias("listed"))
              .dropna().groupBy("list", "pattern", "entry_date").agg(F.min("listed").alias("listed"))
              .withColumn("before", F.lag("listed", 1, False).over(in_order)).filter("listed != before"))
    return (states.withColumn("valid_to", F.lead("entry_date").over(in_order)).filter("listed")
            .select("list", "pattern", F.col("entry_date").alias("valid_from"), "valid_to"))


def patterns_of(url: Column, depth: Column) -> Column:
    """All patterns that cover a URL: its host, the domains above, and its host with up to `depth` path parts."""
    bare = F.regexp_replace(F.regexp_replace(F.lower(F.trim(url)), r"^[a-z][a-z0-9+.-]*://", ""), r"[?#].*$", "")
    host = F.regexp_replace(F.regexp_replace(F.substring_index(bare, "/", 1), "^.*@", ""), r"\.?(:\d*)?$", "")
    labels = F.slice(F.reverse(F.split(host, r"\.")), 1, 127)  # the most that a host name can have
    domains = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda n: F.array_join(F.reverse(F.slice(labels, 1, n)), "."))
    parts = F.filter(F.split(F.regexp_replace(bare, "^[^/]*", ""), "/+"), lambda x: x != "")
    paths = F.transform(F.sequence(F.lit(0), F.least(F.size(parts), depth)),
                        lambda n: F.concat_ws("/", host, F.slice(parts, 1, n)))
    return F.array_distinct(F.concat(domains, paths))


def listed_captures(captures: DataFrame, entries: DataFrame) -> DataFrame:
    """Add `lists`, the sorted names of all lists that covered the URL when it was fetched, and `listed`.

    captures: url, fetched_at and any other columns. A null URL or time is covered by
    no list. Every row of captures stays; rows that repeat are treated alike.
    """
    intervals = validity_intervals(entries)
    parts = intervals.agg(F.coalesce(F.max(F.size(F.split("pattern", "/"))) - 1, F.lit(0))).first()[0]
    key = F.xxhash64("url", "fetched_at")
    keyed = (captures.select("url", "fetched_at").filter("url is not null and fetched_at is not null")
             .select(key.alias("capture_key"), "fetched_at", F.explode(patterns_of(F.col("url"), F.lit(parts))).alias("pattern")))
    in_force = (F.col("fetched_at") >= F.col("valid_from")) & (F.col("valid_to").isNull() | (F.col("fetched_at") < F.col("valid_to")))
    found = (keyed.join(intervals, (keyed.pattern == intervals.pattern) & in_force)
             .groupBy("capture_key").agg(F.array_sort(F.collect_set("list")).alias("lists")))
    rows = captures.select(F.struct(*captures.columns).alias("row"), key.alias("capture_key"))
    lists = F.coalesce("lists", F.array().cast("array<string>"))
    return rows.join(found, "capture_key", "left").select("row.*", lists.alias("lists"), (F.size(lists) > 0).alias("listed"))
