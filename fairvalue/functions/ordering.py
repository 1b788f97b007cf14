"""Distributed positions and running totals over an order.

A window without PARTITION BY, or one whose partition holds a third of the
data, funnels those rows through one task. These helpers instead
range-partition and sort the data, freeze that assignment with a reliable
checkpoint, number and sum rows inside each partition, and add the totals of
all earlier partitions (one small row per partition and group).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fairvalue.session import checkpoint_root


def ordered_scan(df: DataFrame, order_cols: list[Column], position: str | None = None,
                 running: dict[str, Column] | None = None,
                 partition_by: list[str] | None = None) -> DataFrame:
    """Add a 1-based ``position`` and running sums in the given order.

    With ``partition_by`` numbering and sums restart for every group, like
    ``row_number() OVER (PARTITION BY ...)``, but a large group is spread
    over many tasks. ``running`` maps output names to the Column to
    accumulate (row and all earlier rows). ``order_cols`` must define a total
    order within each group for the result to be deterministic. Groups are
    meant to be few and large (list files, runs); their keys must be
    non-NULL.
    """
    running = running or {}
    groups = list(partition_by or [])
    spark = df.sparkSession
    checkpoint_root(spark)
    vals = {f"_v{i}": c for i, c in enumerate(running.values())}
    staged = df.select("*", *[c.alias(k) for k, c in vals.items()])
    full_order = [F.col(g).asc() for g in groups] + list(order_cols)
    staged = staged.orderBy(*full_order).withColumn("_pid", F.spark_partition_id())
    # Freeze the range partitioning: later jobs must see the same assignment.
    staged = staged.checkpoint(eager=True)

    local_keys = ["_pid", *groups]
    w_num = Window.partitionBy(*local_keys).orderBy(*order_cols)
    w_sum = w_num.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    local = staged.withColumn("_n", F.row_number().over(w_num))
    for k in vals:
        local = local.withColumn(f"_s{k}", F.sum(k).over(w_sum))

    totals = staged.groupBy(*local_keys).agg(
        F.count(F.lit(1)).alias("_cnt"), *[F.sum(k).alias(f"_t{k}") for k in vals])
    # One row per (partition, group): bounded by partitions x groups.
    w_prev = (Window.partitionBy(*groups).orderBy("_pid")
              .rowsBetween(Window.unboundedPreceding, -1))
    offsets = totals.select(
        *local_keys,
        F.coalesce(F.sum("_cnt").over(w_prev), F.lit(0)).alias("_ocnt"),
        *[F.coalesce(F.sum(f"_t{k}").over(w_prev), F.lit(0.0)).alias(f"_o{k}") for k in vals])
    out = local.join(F.broadcast(offsets), local_keys)
    exprs = [F.col(c) for c in df.columns]
    if position:
        exprs.append((F.col("_ocnt") + F.col("_n")).cast("bigint").alias(position))
    for (name, _), k in zip(running.items(), vals):
        exprs.append((F.col(f"_o{k}") + F.col(f"_s{k}")).alias(name))
    return out.select(*exprs)
