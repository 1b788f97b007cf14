"""Compare two replicas of web archives by Merkle trees and locate damaged records.

Leaves are the digests of single records. The records that begin in the same range
of offsets form the lowest nodes, and every 16 neighbouring nodes the next one,
up to a root for each archive. Only below roots that differ are further nodes
compared, level by level, down to the records.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fairvalue.session import freeze

FAN_OUT = 16


def record_digests(records: DataFrame, range_bytes: int) -> DataFrame:
    """archive, offset, node (number of the range), length, digest; a null record counts as empty."""
    record = F.coalesce(F.col("record").cast("binary"), F.lit(b""))
    return records.select("archive", "offset", F.floor(F.col("offset") / range_bytes).alias("node"),
                          F.octet_length(record).alias("length"), F.sha2(record, 256).alias("digest"))


def tree_levels(digests: DataFrame, height: int) -> list[DataFrame]:
    """Nodes (archive, node, digest) of each level, from offset ranges to roots."""
    one = F.concat_ws(":", F.lpad(F.col("offset").cast("string"), 20, "0"), "length", "digest")
    levels = [freeze(digests.groupBy("archive", "node")
                     .agg(F.sha2(F.concat_ws(",", F.array_sort(F.collect_set(one))), 256).alias("digest")))]
    for _ in range(height):
        child = F.struct("node", "digest")
        parents = (levels[-1].groupBy("archive", F.floor(F.col("node") / FAN_OUT).alias("parent"))
                   .agg(F.array_sort(F.collect_list(child)).alias("children")))
        levels.append(freeze(parents.select(
            "archive", F.col("parent").alias("node"), F.sha2(F.to_json("children"), 256).alias("digest"))))
    return levels


def _both(left: DataFrame, right: DataFrame, keys: list[str]) -> DataFrame:
    """Rows that differ between the sides, with the digests of both."""
    a, b = left.alias("a"), right.alias("b")
    same = F.lit(True)
    for key in keys:
        same = same & F.col(f"a.{key}").eqNullSafe(F.col(f"b.{key}"))
    return (a.join(b, same, "full").filter(~F.col("a.digest").eqNullSafe(F.col("b.digest")))
            .select(*(F.coalesce(f"a.{k}", f"b.{k}").alias(k) for k in keys),
                    F.col("a.digest").alias("digest"), F.col("b.digest").alias("replica_digest")))


def audit_replicas(records: DataFrame, replica: DataFrame, range_bytes: int = 1 << 16) -> DataFrame:
    """Records that differ between two replicas.

    Both: archive, offset, record (bytes). Returns archive, offset, status
    (`changed`, `missing` or `extra` in the replica), digest and
    replica_digest. Rows that repeat count once; a null archive or offset is
    compared like any other value.
    """
    sides = [freeze(record_digests(x, range_bytes)) for x in (records, replica)]
    top, height = max(x.agg(F.coalesce(F.max("node"), F.lit(0))).first()[0] for x in sides), 0
    while top:
        top, height = top // FAN_OUT, height + 1
    trees = [tree_levels(x, height) for x in sides]
    wrong = _both(trees[0][-1], trees[1][-1], ["archive", "node"])
    for level in reversed(range(height)):
        parents = wrong.select(F.col("archive").alias("in_archive"), F.col("node").alias("parent"))
        below = [x[level].join(parents, F.col("archive").eqNullSafe(F.col("in_archive"))
                               & F.floor(F.col("node") / FAN_OUT).eqNullSafe(F.col("parent")), "left_semi") for x in trees]
        wrong = _both(*below, ["archive", "node"])
    ranges = wrong.select(F.col("archive").alias("in_archive"), F.col("node").alias("in_node"))
    leaves = [x.distinct().join(ranges, F.col("archive").eqNullSafe(F.col("in_archive"))
                                & F.col("node").eqNullSafe(F.col("in_node")), "left_semi") for x in sides]
    status = F.when(F.col("digest").isNull(), "extra").when(F.col("replica_digest").isNull(), "missing").otherwise("changed")
    return _both(*leaves, ["archive", "offset"]).select("archive", "offset", status.alias("status"), "digest", "replica_digest")
