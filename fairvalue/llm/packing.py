"""Tokenise documents and pack them into training sequences of a fixed length.

Only token counts decide which pieces share a sequence, so the packing is planned
on the histogram of lengths, which has at most one row per possible length:
minimum bin slack finds the fullest combination for one sequence by a bitset
subset sum over the lengths at hand, and uses it as often as the supply
allows. Pieces then take the planned places of their length by rank.
"""

from __future__ import annotations

import base64
import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fairvalue.session import freeze
from fairvalue.sources.tables import read_table

SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
END_OF_TEXT = "<|endoftext|>"


def load_encoding(path: str):
    """Byte-level tokenizer from a file of base64 tokens with their ranks, one a line.

    The end-of-text marker, which has the id after the last rank, is recognised in texts.
    """
    import tiktoken

    with open(path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding(os.path.basename(path), pat_str=SPLIT, mergeable_ranks=ranks,
                             special_tokens={END_OF_TEXT: len(ranks)})


def token_pieces(docs: DataFrame, tokenizer_path: str, size: int = 2048, end_id: int = 0,
                 with_ids: bool = False) -> DataFrame:
    """Token counts of every document, cut into pieces of at most `size` tokens.

    A document's ids are those of its text followed by end_id; a null text counts
    as empty. Longer documents are cut into pieces of exactly `size`, of which
    only the first may be shorter. Returns doc_id, piece, start, length,
    ids_crc32 and, if asked for, ids (little-endian 32-bit integers).
    """
    names = ["doc_id", "piece", "start", "length", "ids_crc32"] + ["ids"] * with_ids

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding, end = load_encoding(tokenizer_path), np.array([end_id], "<u4").tobytes()
        for batch in batches:
            out: list[list] = [[] for _ in names]
            for row, text in enumerate(batch.column(1)):
                ids = encoding.encode_to_numpy(text.as_py() or "", allowed_special="all").astype("<u4").tobytes() + end
                total = len(ids) // 4
                start, stop = 0, total % size or size
                for piece in range(-(-total // size)):
                    part = ids[4 * start:4 * stop]
                    for column, value in zip(out, (row, piece, start, stop - start, zlib.crc32(part), part)):
                        column.append(value)
                    start, stop = stop, stop + size
            yield pa.RecordBatch.from_arrays([
                batch.column(0).take(pa.array(out[0], pa.int64())), pa.array(out[1], pa.int32()),
                *(pa.array(x, pa.int64()) for x in out[2:5]), *(pa.array(x, pa.binary()) for x in out[5:])], names)

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        rows, f"doc_id {kind}, piece int, start long, length long, ids_crc32 long" + ", ids binary" * with_ids)


def fullest(counts: dict[int, int], space: int) -> dict[int, int]:
    """The combination of available lengths that leaves the least of `space`, longer ones first."""
    reachable, mask, stages = 1, (1 << (space + 1)) - 1, []
    for length in sorted(counts, reverse=True):
        left, share = min(counts[length], space // length), 1
        while left:
            share = min(share, left)
            stages.append((length, share, reachable))
            reachable |= (reachable << (length * share)) & mask
            left -= share
            share *= 2
        if reachable >> space:
            break
    at, chosen = reachable.bit_length() - 1, {}
    for length, share, before in reversed(stages):
        if not before >> at & 1:
            chosen[length] = chosen.get(length, 0) + share
            at -= length * share
    return chosen


def plan_sequences(histogram: dict[int, int], size: int) -> list[tuple[int, dict[int, int]]]:
    """Fill all sequences: (number of alike sequences, pieces of each length in one of them)."""
    left, plan = dict(histogram), []
    while left:
        longest = max(left)
        others = {k: n - (k == longest) for k, n in left.items() if k <= size - longest and n > (k == longest)}
        chosen = fullest(others, size - longest)
        chosen[longest] = chosen.get(longest, 0) + 1
        times = min(left[k] // n for k, n in chosen.items())
        plan.append((times, chosen))
        for k, n in chosen.items():
            left[k] -= times * n
            if not left[k]:
                del left[k]
    return plan


class Places:
    """The planned places as arrays: where the piece of a given length and rank goes."""

    def __init__(self, plan: list[tuple[int, dict[int, int]]]):
        rows, used, sequence = [], {}, 0
        for times, chosen in plan:
            offset = 0
            for length, count in sorted(chosen.items(), reverse=True):
                rows.append((length, used.get(length, 0), count, sequence, offset))
                used[length] = used.get(length, 0) + times * count
                offset += length * count
            sequence += times
        rows.sort()
        self.length, self.rank, self.count, self.sequence, self.offset = np.array(rows, np.int64).reshape(-1, 5).T
        self.first = np.searchsorted(self.length, np.arange(self.length.max(initial=0) + 2))

    def find(self, length: np.ndarray, rank: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        low, high = self.first[length], self.first[length + 1]
        while (high - low > 1).any():  # binary search in the rows of each length
            middle = (low + high) // 2
            below = self.rank[middle] <= rank
            low, high = np.where(below, middle, low), np.where(below, high, np.maximum(middle, low + 1))
        within = rank - self.rank[low]
        return (self.sequence[low] + within // self.count[low],
                self.offset[low] + within % self.count[low] * length)


def pack(pieces: DataFrame, size: int = 2048) -> DataFrame:
    """Add sequence_id and offset to rows with a `length` of 1 to `size`.

    Every row gets a place of its own; rows of a sequence lie without gaps from
    offset 0. Rows are ranked within each length in many groups side by side, so
    that a frequent length does not meet in one task.
    """
    spark = pieces.sparkSession
    keys = [c for c in ("doc_id", "piece") if c in pieces.columns] or pieces.columns
    groups = int(spark.conf.get("spark.sql.shuffle.partitions"))
    pieces = freeze(pieces.withColumn("_group", F.pmod(F.xxhash64(*keys), F.lit(groups))))
    counts = pieces.groupBy("length", "_group").agg(F.count("*").alias("_n"))
    before = Window.partitionBy("length").orderBy("_group").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select("length", "_group", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_start"))
    histogram = {r[0]: r[1] for r in pieces.groupBy("length").count().collect()}
    places = spark.sparkContext.broadcast(Places(plan_sequences(histogram, size)))

    @F.pandas_udf("sequence_id long, offset long")
    def place(length, rank):
        import pandas as pd

        sequence, offset = places.value.find(length.to_numpy(), rank.to_numpy())
        return pd.DataFrame({"sequence_id": sequence, "offset": offset})

    ranked = pieces.withColumn("_row", F.row_number().over(Window.partitionBy("length", "_group").orderBy(*keys)))
    return (ranked.join(starts, ["length", "_group"])
            .withColumn("_place", place("length", F.col("_start") + F.col("_row") - 1))
            .select(*[c for c in pieces.columns if c != "_group"], "_place.sequence_id", "_place.offset"))


def packed_documents(spark: SparkSession, root: str, tokenizer_folder: str | None = None) -> DataFrame:
    """All documents as byte-pair tokens in sequences of 2048."""
    folder = tokenizer_folder or os.environ["TOKENIZER_DIR"]
    return pack(token_pieces(read_table(spark, root, "documents"), f"{folder}/byte_bpe_50k.tiktoken"))
