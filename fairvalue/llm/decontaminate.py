"""Find passages of evaluation items in training documents, and cut them out.

Each task indexes the texts of a shard with an FM-index over words and searches
it for every window of consecutive item words. Only stretches of words that all
occur in the items are indexed, as no window can lie elsewhere. Documents are not shuffled; the item
windows go to every task, as the items are a fixed set of tests that does not
grow with the documents.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fairvalue.llm.fm_index import FMIndex
from fairvalue.llm.texts import text_chunks, words
from fairvalue.sources.tables import read_table

IS_WORD = np.zeros(256, bool)
IS_WORD[48:58] = IS_WORD[65:91] = IS_WORD[97:123] = IS_WORD[128:] = True
#: Words in a shard's index; a longer document makes a shard of its own.
SHARD_WORDS = 1 << 20
#: Most text of evaluation items that is sent to every task.
ITEM_BYTES = 256 << 20


@dataclass
class Windows:
    """All windows of the items as rows of word numbers, and the items of each."""

    vocabulary: np.ndarray  # sorted word hashes; a word's number is its place, from 1
    patterns: np.ndarray
    lengths: np.ndarray
    first_item: np.ndarray
    items: np.ndarray
    names: list[str]


def item_windows(names: list[str], texts: list[str | None], width: int) -> Windows:
    numbers: list[np.ndarray] = []
    vocabulary = np.zeros(0, np.uint64)
    found = []
    for _, offsets, data in text_chunks(pa.array(texts, pa.string())):
        _, _, hashes, first = words(data, offsets, IS_WORD)
        found += [hashes[a:b] for a, b in zip(first[:-1], first[1:])]
    if found:
        vocabulary = np.unique(np.concatenate(found))
    owners = []
    for item, hashes in enumerate(found):
        ids = np.searchsorted(vocabulary, hashes) + 1
        if len(ids):
            size = min(width, len(ids))
            rows = np.lib.stride_tricks.sliding_window_view(ids, size)
            numbers.append(np.pad(rows, ((0, 0), (width - size, 0))))
            owners.append(np.full(len(rows), item))
    if not numbers:
        return Windows(vocabulary, np.zeros((0, width), np.int64), *[np.zeros(0, np.int64)] * 3, names)
    patterns, which = np.unique(np.concatenate(numbers), axis=0, return_inverse=True)
    pairs = np.unique(np.stack([which.ravel(), np.concatenate(owners)], axis=1), axis=0)
    first = np.searchsorted(pairs[:, 0], np.arange(len(patterns) + 1))
    return Windows(vocabulary, patterns, (patterns > 0).sum(axis=1), first, pairs[:, 1], names)


class Shard:
    """Stretches of item words gathered from some documents, until they are searched."""

    def __init__(self, windows: Windows):
        self.windows, self.least = windows, int(windows.lengths.min()) if len(windows.lengths) else 0
        self.clear()

    def clear(self) -> None:
        self.parts: list[tuple[np.ndarray, ...]] = []
        self.size = 0

    def add(self, row: int, starts, ends, hashes, first) -> None:
        """Add the words of texts numbered from `row`."""
        vocabulary = self.windows.vocabulary
        if not self.least or not len(hashes):
            return
        at = np.searchsorted(vocabulary, hashes)
        at[at == len(vocabulary)] = 0
        known = vocabulary[at] == hashes
        begins = known.copy()
        begins[1:] &= ~known[:-1]
        edges = first[:-1][first[:-1] < len(known)]
        begins[edges] = known[edges]
        places = np.flatnonzero(known)
        stretch = np.cumsum(begins)[places]
        places = places[np.bincount(stretch)[stretch] >= self.least]
        if len(places):
            texts = np.searchsorted(first, places, "right") - 1
            new = np.concatenate(([True], (np.diff(places) > 1) | (np.diff(texts) > 0)))
            self.parts.append((at[places] + 1, new, texts + row, starts[places], ends[places]))
            self.size += len(places)

    def search(self):
        """Hit words as (text, start, end, joins the hit word before), and (text, item) pairs."""
        if not self.parts:
            return None
        ids, new, texts, starts, ends = map(np.concatenate, zip(*self.parts))
        self.clear()
        slots = np.arange(len(ids)) + np.cumsum(new) - 1
        symbols = np.zeros(slots[-1] + 2, np.int64)
        symbols[slots] = ids
        index = FMIndex(symbols, len(self.windows.vocabulary) + 1)
        found, low, high = index.search(self.windows.patterns)
        counts = high - low
        window = np.repeat(found, counts)
        rows = np.arange(len(window)) + np.repeat(low - np.concatenate(([0], np.cumsum(counts)[:-1])), counts)
        places = np.searchsorted(slots, index.locate(rows))
        cover = np.bincount(places, minlength=len(ids) + 1)
        cover -= np.bincount(places + self.windows.lengths[window], minlength=len(ids) + 1)
        hit = np.flatnonzero(np.cumsum(cover)[:-1] > 0)
        joins = np.concatenate(([False], np.diff(hit) == 1))[:len(hit)] & ~new[hit]
        pairs = np.unique(texts[places] * len(self.windows.patterns) + window)
        text, window = pairs // len(self.windows.patterns), pairs % len(self.windows.patterns)
        spans = self.windows.first_item[window + 1] - self.windows.first_item[window]
        item = self.windows.items[np.arange(spans.sum()) + np.repeat(
            self.windows.first_item[window] - np.concatenate(([0], np.cumsum(spans)[:-1])), spans)]
        return texts[hit], starts[hit], ends[hit], joins, np.repeat(text, spans), item


def scan(column, windows: Windows) -> tuple[np.ndarray, dict[int, tuple[int, list, set[int]]]]:
    """Words of each text, and for texts with hits: hit words, byte spans, numbers of the items."""
    counts, hits = np.zeros(len(column), np.int64), {}
    shard, offset_of = Shard(windows), np.zeros(len(column), np.int64)

    def collect() -> None:
        found = shard.search()
        if found is None:
            return
        for text, start, end, joins in zip(*(x.tolist() for x in found[:4])):
            n, spans, items = hits.get(text) or (0, [], set())
            if joins and spans:
                spans[-1][1] = end - int(offset_of[text])
            else:
                spans.append([start - int(offset_of[text]), end - int(offset_of[text])])
            hits[text] = (n + 1, spans, items)
        for text, item in zip(found[4].tolist(), found[5].tolist()):
            hits[text][2].add(item)

    for row, offsets, data in text_chunks(column):
        starts, ends, hashes, first = words(data, offsets, IS_WORD)
        counts[row:row + len(offsets) - 1] = np.diff(first)
        offset_of[row:row + len(offsets) - 1] = offsets[:-1]
        shard.add(row, starts, ends, hashes, first)
        if shard.size > SHARD_WORDS:
            collect()
    collect()
    return counts, hits


def _windows_for_tasks(items: DataFrame, width: int, item_column: str):
    """Broadcast the windows of all items, after a check of their size."""
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    if size > ITEM_BYTES:
        raise ValueError(f"the items hold {size} bytes of text; at most {ITEM_BYTES} can go to every task")
    rows = items.select(F.col(item_column).cast("string"), "text").collect()
    return items.sparkSession.sparkContext.broadcast(
        item_windows([r[0] for r in rows], [r[1] for r in rows], width))


def find_contamination(docs: DataFrame, items: DataFrame, width: int = 10) -> DataFrame:
    """Report which words of each document lie in a passage of an evaluation item.

    A passage is `width` consecutive words of an item, or all words of a shorter
    one. Words are runs of ASCII letters and digits and of all other non-ASCII
    characters, A-Z in lower case. One row per input row: doc_id, n_words,
    n_hit (words in any passage), n_items (different ids), items_sha256 (of the item ids, sorted
    as strings and joined by commas), contaminated, and spans (the bytes from
    the first to the last word of each hit run). Null and empty texts have no
    words; items without words match nothing.
    """
    shared = _windows_for_tasks(items, width, "item_id")

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        windows = shared.value
        for batch in batches:
            counts, hits = scan(batch.column(1), windows)
            of = [hits.get(i, (0, [], ())) for i in range(len(counts))]
            names = [sorted({windows.names[k] for k in x[2] if windows.names[k] is not None}) for x in of]
            yield pa.RecordBatch.from_arrays([
                batch.column(0), pa.array(counts), pa.array([x[0] for x in of], pa.int64()),
                pa.array([len({windows.names[k] for k in x[2]}) for x in of], pa.int64()),
                pa.array([hashlib.sha256(",".join(x).encode()).hexdigest() for x in names], pa.string()),
                pa.array([x[0] > 0 for x in of], pa.bool_()),
                pa.array([[{"start": a, "end": b} for a, b in x[1]] for x in of],
                         pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))),
            ], ["doc_id", "n_words", "n_hit", "n_items", "items_sha256", "contaminated", "spans"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        rows, f"doc_id {kind}, n_words long, n_hit long, n_items long, items_sha256 string, contaminated boolean, "
              "spans array<struct<start: long, end: long>>")


def remove_contamination(docs: DataFrame, items: DataFrame, width: int = 10) -> DataFrame:
    """Cut the passages that `find_contamination` reports out of the column text.

    All rows and all other columns stay as they are; n_chars, if there, follows the text.
    """
    shared = _windows_for_tasks(items, width, "item_id")
    place = docs.columns.index("text")

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            _, hits = scan(batch.column(place), shared.value)
            if hits:
                texts = batch.column(place).to_pylist()
                for row, (_, spans, _) in hits.items():
                    data, parts, at = texts[row].encode(), [], 0
                    for start, end in spans:
                        parts.append(data[at:start])
                        at = end
                    texts[row] = b"".join([*parts, data[at:]]).decode()
                batch = batch.set_column(place, "text", pa.array(texts, batch.schema.field(place).type))
            yield batch

    out = docs.mapInArrow(rows, docs.schema)
    return out.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) \
        if "n_chars" in docs.columns else out


def benchmark_contamination(spark: SparkSession, root: str) -> DataFrame:
    """Documents against ten-word windows of the benchmark items."""
    return find_contamination(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))
