"""Joins of many rows with one row for each of their keys."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def join_groups(rows: DataFrame, groups: DataFrame, keys: list[str], how: str = "inner") -> DataFrame:
    """Join, inner or left, with a grouped result, in which a key that holds many rows is split over tasks.

    Adaptive execution splits a hot partition only if both sides are shuffled for
    the join. A grouped side would be taken as it lies, so a hash joins the keys
    to have it dealt out again; it is the smaller side by far.
    """
    deal = F.xxhash64(*keys).alias("_deal")
    return rows.select("*", deal).join(groups.select("*", deal), [*keys, "_deal"], how).drop("_deal")
