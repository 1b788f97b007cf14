"""Remove long byte strings that occur more than once in a corpus.

Sorting every suffix of a corpus would move hundreds of bytes for each byte of
text. So the suffixes sorted are those that matter:

1. Every string of `length` bytes has an anchor: the place of its smallest
   hashed quarter-length token. Equal strings have their anchors at the same place, and
   neighbouring strings share one, so anchors are few. An anchor whose token
   occurs once in the corpus leads no repeated string.
2. For the others the bytes around the anchor are fetched, once for each distinct
   context. Contexts that occur twice are repeated as a whole.
3. The suffixes in the remaining contexts are dealt into buckets by sampled
   splitters of their leading token, and each bucket is sorted by multikey
   quicksort. Suffixes equal in their first `length` bytes are repeated. A bucket is
   sorted in portions; rows with the same leading token are carried over from
   one portion to the next, so that they are compared across the boundary.
   The suffixes of a token that leads too many contexts for one task are dealt out
   one by one, by all of their first `length` bytes.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fairvalue.llm.joins import join_groups
from fairvalue.llm.texts import mix, prefix_sums, span_hashes, text_chunks
from fairvalue.session import freeze, store
from fairvalue.sources.tables import read_table

#: Low bits of a hash that hold a place while the smallest is sought; longer texts are scanned in segments.
PLACE_BITS = 23
#: Bytes of context that are sorted at once.
PORTION_BYTES = 4 << 20
#: Most different contexts of one leading token that are sorted in one task.
TASK_CONTEXTS = 10_000


def sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    span = 1
    while 2 * span <= width:
        values = np.minimum(values[:-span], values[span:])
        span *= 2
    return np.minimum(values[:len(values) - (width - span)], values[width - span:])


def find_anchors(data: np.ndarray, offsets: np.ndarray, length: int):
    """For each text its anchors: text number, token hash, context hash, first and last string start."""
    token, out = length // 4, []
    usable = np.flatnonzero(np.diff(offsets) >= length)
    if not len(usable):
        return [np.zeros(0, np.int64)] * 5
    sums = prefix_sums(data)
    step = (1 << PLACE_BITS) - length
    for begin in range(0, len(data) - length + 1, step):
        end = min(len(data), begin + step + length - 1)
        starts = np.arange(begin, end - token + 1)
        hashes = span_hashes(sums, starts, starts + token) >> np.uint64(PLACE_BITS) << np.uint64(PLACE_BITS)
        hashes |= np.arange(len(starts), dtype=np.uint64)
        places = (sliding_minimum(hashes, length - token + 1) & np.uint64((1 << PLACE_BITS) - 1)).astype(np.int64)
        first = np.clip(offsets[usable] - begin, 0, len(places))
        last = np.clip(offsets[usable + 1] - length + 1 - begin, 0, len(places))  # exclusive
        inside = np.zeros(len(places) + 1, np.int64)
        np.add.at(inside, first, 1)
        np.add.at(inside, last, -1)
        inside = np.cumsum(inside[:-1]) > 0
        changes = np.concatenate(([True], places[1:] != places[:-1]))
        changes[first[first < len(places)]] = True
        low = np.flatnonzero(changes & inside)
        if not len(low):
            continue
        stops = np.flatnonzero(np.concatenate((changes | ~inside, [True])))
        high = stops[np.searchsorted(stops, low, "right")] - 1
        anchor, low, high = places[low] + begin, low + begin, high + begin
        text = np.searchsorted(offsets, low, "right") - 1
        context = mix(span_hashes(sums, low, high + length) + (anchor - low).astype(np.uint64))
        out.append((text, span_hashes(sums, anchor, anchor + token).view(np.int64), context.view(np.int64),
                    low - offsets[text], high - offsets[text], anchor - low))
    return [np.concatenate(x) for x in zip(*out)] if out else [np.zeros(0, np.int64)] * 6


def _anchors(docs: DataFrame, length: int) -> DataFrame:
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, offsets, data in text_chunks(batch.column(1)):
                found = find_anchors(data, offsets, length)
                if len(found[0]):
                    yield pa.RecordBatch.from_arrays(
                        [batch.column(0).take(pa.array(found[0] + row)), *map(pa.array, found[1:])],
                        ["row_key", "token", "context", "low", "high", "lead"])

    return docs.select("row_key", "text").mapInArrow(
        rows, "row_key long, token long, context long, low long, high long, lead long")


def repeated_suffixes(sums: np.ndarray, starts: np.ndarray, length: int, digit: int) -> np.ndarray:
    """Multikey quicksort, one `digit` of bytes after the other: numbers of the starts
    whose first `length` bytes also follow another start."""
    left, group = np.arange(len(starts)), np.zeros(len(starts), np.uint64)
    for depth in range(0, length, digit):
        if not len(left):
            break
        at = starts[left] + depth
        keys = mix(span_hashes(sums, at, at + min(digit, length - depth)) + group)
        order = np.argsort(keys)
        keys = keys[order]
        same = np.concatenate(([False], keys[1:] == keys[:-1], [False]))
        tied = same[1:] | same[:-1]
        left, group = left[order[tied]], keys[tied]
    return left


def _sorted_portions(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Rows in portions that never part two rows with the same leading token."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        held.append(batch)
        if sum(b.nbytes for b in held) > PORTION_BYTES:
            table = pa.Table.from_batches(held)
            tokens = table.column("token").to_numpy()
            cut = int(np.flatnonzero(tokens != tokens[-1])[-1]) + 1 if tokens[0] != tokens[-1] else 0
            if cut:
                yield table.slice(0, cut)
                held = table.slice(cut).to_batches()
    if held:
        yield pa.Table.from_batches(held)


def _repeated_parts(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    for table in _sorted_portions(batches):
        offsets, starts, owner, first = [0], [], [], 0
        pieces = table.column("bytes").combine_chunks()
        data = np.frombuffer(b"".join(x.as_py() for x in pieces), np.uint8)
        for number, piece in enumerate(pieces):
            count = len(piece.as_py()) - length + 1
            starts.append(np.arange(first, first + count))
            owner.append(np.full(count, number))
            first += count + length - 1
            offsets.append(first)
        if not starts:
            continue
        starts, owner, offsets = np.concatenate(starts), np.concatenate(owner), np.array(offsets)
        found = np.sort(repeated_suffixes(prefix_sums(data), starts, length, length // 4))
        at, of = starts[found], owner[found]
        new = np.concatenate(([True], (np.diff(at) > 1) | (np.diff(of) > 0)))[:len(at)]
        first, last = np.flatnonzero(new), np.flatnonzero(np.append(new[1:], True))[:new.sum()]
        rows = pa.array(of[first])
        yield pa.RecordBatch.from_arrays(
            [table.column(c).combine_chunks().take(rows) for c in ("token", "context")]
            + [pa.array(at[x] - offsets[of[first]]) for x in (first, last)], ["token", "context", "from", "to"])


def _repeated_keys(rows: DataFrame, key: str) -> DataFrame:
    """Keys that occur twice or more, stored so that Spark knows their size and may spare the rows a shuffle."""
    return store(rows.groupBy(key).agg(F.count("*").alias("n")).filter("n > 1").select(key))


def _single_suffixes(pieces: DataFrame, length: int) -> DataFrame:
    """Repeated parts of pieces whose leading token is too frequent for one task: token, context, from, to.

    Neighbouring suffixes are taken together first. Only where the bytes that all
    of them hold are repeated is each suffix looked at by itself.
    """
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            first = batch.column(2).to_numpy()
            for row, offsets, data in text_chunks(batch.column(3)):
                counts = np.diff(offsets) - length + 1
                piece = np.repeat(np.arange(len(counts)), counts)
                at = np.arange(len(piece)) - np.repeat(np.cumsum(counts) - counts, counts)
                starts = offsets[piece] + at
                of = pa.array(piece + row)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(of), batch.column(1).take(of), pa.array(at + first[piece + row]),
                     pa.array(span_hashes(prefix_sums(data), starts, starts + length).view(np.int64))],
                    ["token", "context", "at", "suffix"])

    width = -(-(length - length // 4 + 1) // 4)
    last = F.col("lead") - F.col("k") * width
    runs = (pieces.withColumn("k", F.explode(F.sequence(F.lit(0), F.lit(3))))
            .withColumn("core", F.xxhash64("k", F.substring("bytes", (last + 1).cast("int"), F.lit(length - width + 1))))
            .withColumn("first", F.greatest(F.lit(0), last - width + 1))
            .withColumn("last", F.least(F.octet_length("bytes") - length, last)).filter("first <= last")
            .withColumn("bytes", F.substring("bytes", (F.col("first") + 1).cast("int"),
                                             (F.col("last") - F.col("first") + length).cast("int"))))
    suffixes = (join_groups(runs, _repeated_keys(runs, "core"), ["core"]).select("token", "context", "first", "bytes")
                .mapInArrow(rows, "token long, context long, at long, suffix long"))
    in_order = Window.partitionBy("token", "context").orderBy("at")
    return (join_groups(suffixes, _repeated_keys(suffixes, "suffix"), ["suffix"])
            .withColumn("run", F.col("at") - F.row_number().over(in_order))
            .groupBy("token", "context", "run").agg(F.min("at").alias("from"), F.max("at").alias("to")).drop("run"))


def repeated_spans(docs: DataFrame, length: int) -> DataFrame:
    """Byte spans covered by strings of `length` bytes that start twice or more in `docs`.

    docs: row_key, text. Returns row_key, spans (overlapping, in no order).
    """
    anchors = _anchors(docs, length)
    tokens = (anchors.groupBy("token").agg(F.count("*").alias("n")).filter("n > 1").select("token"))
    repeated = freeze(join_groups(anchors, tokens, ["token"]))
    contexts = freeze(repeated.groupBy("token", "context").agg(
        F.count("*").alias("n"), F.min(F.struct("row_key", "low", "high", "lead")).alias("place")))
    rivals = freeze(contexts.groupBy("token").agg(F.count("*").alias("k")).filter("k > 1"))
    pieces = (join_groups(contexts, rivals, ["token"]).select("token", "context", "k", "place.*")
              .join(docs.select("row_key", F.col("text").cast("binary").alias("bytes")).dropDuplicates(["row_key"]), "row_key")
              .select("token", "context", "k", F.expr(f"substring(bytes, cast(low + 1 as int), cast(high - low + {length} as int))")
                      .alias("bytes"), "lead"))
    pieces = store(pieces).withColumn("leading", F.expr(f"substring(bytes, cast(lead + 1 as int), {length // 4})"))
    parts = (pieces.filter(F.col("k") <= TASK_CONTEXTS).repartitionByRange("leading").sortWithinPartitions("leading", "token")
             .select("token", "context", "bytes")
             .mapInArrow(lambda rows: _repeated_parts(rows, length), "token long, context long, from long, to long"))
    frequent = F.col("k") > TASK_CONTEXTS
    if rivals.filter(frequent).limit(1).count():
        parts = parts.union(_single_suffixes(pieces.filter(frequent), length))
    whole = contexts.filter("n > 1").select("token", "context", F.lit(0).cast("long").alias("from"),
                                            (F.col("place.high") - F.col("place.low")).alias("to"))
    once = contexts.filter("n = 1").select("token", "context")
    found = whole.union(parts.join(once, ["token", "context"]).select(*whole.columns))
    return (join_groups(repeated, found, ["token", "context"])
            .groupBy("row_key").agg(F.collect_list(F.struct(
                (F.col("low") + F.col("from")).alias("start"), (F.col("low") + F.col("to") + length).alias("end")))
                .alias("spans")))


def merge_spans(spans: list[dict]) -> list[list[int]]:
    merged: list[list[int]] = []
    for start, end in sorted((s["start"], s["end"]) for s in spans):
        if merged and start <= merged[-1][1]:
            merged[-1][1] = max(end, merged[-1][1])
        else:
            merged.append([start, end])
    return merged


def without(data: bytes, spans: list[list[int]]) -> bytes:
    edges = [0, *(x for span in spans for x in span), len(data)]
    return b"".join(data[a:b] for a, b in zip(edges[::2], edges[1::2]))


def _with_spans(docs: DataFrame, length: int) -> DataFrame:
    """Columns row (all columns of docs) and spans."""
    key = F.xxhash64("doc_id", "text").alias("row_key")
    spans = repeated_spans(docs.filter(F.octet_length("text") >= length).select(key, "text"), length)
    return docs.select(key, F.struct(*docs.columns).alias("row")).join(spans, "row_key", "left").select("row", "spans")


def report_repeats(docs: DataFrame, length: int = 400) -> DataFrame:
    """What removing all repeated strings of `length` bytes leaves of each text.

    A byte goes if any string of `length` bytes that covers it also starts
    elsewhere, in another document or the same one; all occurrences go. One row
    per input row: doc_id, n_bytes, n_removed, n_spans (maximal removed runs),
    kept_sha256 (of the remaining bytes), text (what they spell, without characters that
    lost some of their bytes). Null counts as empty. Rows that occur twice repeat each other.
    """
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out: list[list] = [[], [], [], [], []]
            for text, found in zip(batch.column(1), batch.column(2)):
                data, spans = (text.as_py() or "").encode(), merge_spans(found.as_py() or [])
                kept = without(data, spans)
                for column, value in zip(out, (len(data), len(data) - len(kept), len(spans),
                                               hashlib.sha256(kept).hexdigest(), kept.decode(errors="ignore"))):
                    column.append(value)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *(pa.array(x, pa.int64()) for x in out[:3]), *(pa.array(x, pa.string()) for x in out[3:])],
                ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "text"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return _with_spans(docs.select("doc_id", "text"), length).select("row.doc_id", "row.text", "spans").mapInArrow(
        rows, f"doc_id {kind}, n_bytes long, n_removed long, n_spans long, kept_sha256 string, text string")


def remove_repeats(docs: DataFrame, length: int = 400) -> DataFrame:
    """Cut what `report_repeats` finds out of the column text; all rows and other columns stay.

    A character that loses some of its bytes goes as a whole. n_chars, if there, follows the text.
    """
    @F.pandas_udf("string")
    def cut(texts, found):
        import pandas as pd

        return pd.Series([t if t is None or s is None else
                          without(t.encode(), merge_spans(s)).decode(errors="ignore") for t, s in zip(texts, found)])

    text = F.when(F.col("spans").isNull(), F.col("row.text")).otherwise(cut("row.text", "spans"))
    out = _with_spans(docs, length).withColumn("text", text)
    new = {"text": F.col("text")}
    if "n_chars" in docs.columns:
        new["n_chars"] = F.length("text").cast(docs.schema["n_chars"].dataType)
    return out.select(*(new.get(c, F.col("row")[c]).alias(c) for c in docs.columns))


def repeated_bytes(spark: SparkSession, root: str) -> DataFrame:
    """Documents without any string of 400 bytes that occurs twice."""
    return report_repeats(read_table(spark, root, "documents"))
