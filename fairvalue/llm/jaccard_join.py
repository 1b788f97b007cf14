"""Near-duplicate documents: groups linked by the Jaccard similarity of their word n-grams.

Every pair at or above the threshold is found, yet pairs are never listed:

1. Each document's set of n-grams is cut into parts by hash, more parts than
   two linked sets can have differences. Linked documents so share at least one
   whole part, and few others do. Below a similarity of 90 % such parts hold so few
   n-grams that one common passage would tie thousands of documents together; there
   bands of minimum hashes take their place, and a pair at the threshold itself goes
   unnoticed with a chance of about one in ten million. Documents that share a part or a band form a
   candidate group.
2. Within a candidate group a T-occurrence search follows links: inverted lists
   of rare n-grams are merged, those of frequent ones are only probed by binary
   search, and documents with the required overlap are linked. Documents already
   reached leave the lists, so a group of copies costs about one search.

Equal sets are collapsed before both steps. Candidate groups too large for one
task are cut into blocks, and each pair of blocks is searched by a task of its own.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fairvalue.llm.graph import components
from fairvalue.llm.texts import SPACES, mix, sequence_hashes, text_chunks, words
from fairvalue.session import freeze
from fairvalue.sources.tables import read_table

IS_WORD = np.ones(256, bool)
IS_WORD[list(SPACES)] = False
#: Bytes of text that one search task holds; larger candidate groups are cut into blocks.
BLOCK_BYTES = 32 << 20


def shingle_sets(column, width: int) -> Iterator[np.ndarray]:
    """The sorted, distinct n-gram hashes of each text.

    A text of fewer than `width` words has its whole word sequence as its only
    member; one without words has none.
    """
    for _, offsets, data in text_chunks(column):
        _, _, hashes, first = words(data, offsets, IS_WORD)
        grams = sequence_hashes(hashes, width)
        for a, b in zip(first[:-1], first[1:]):
            if b - a >= width:
                found = np.sort(grams[a:b - width + 1])
                yield found[np.concatenate(([True], found[1:] != found[:-1]))]
            else:
                yield sequence_hashes(hashes[a:b], int(b - a)) if b > a else grams[:0]


class Parts:
    """How many parts sets of each size are cut into.

    Sizes fall into classes such that linked sets lie in the same class or in
    neighbouring ones. A set is cut once for its own class and once for the one
    below. `spare` parts more than needed make up for parts without members.
    """

    def __init__(self, percent: int):
        self.percent, self.tops = percent, [0, 1]

    def differences(self, size_class: int) -> int:
        """Most members that two linked sets, the smaller of this class, do not share."""
        top = self.tops[size_class]
        return (top + 100 * top // self.percent) * (100 - self.percent) // (100 + self.percent)

    def signatures(self, grams: np.ndarray) -> np.ndarray:
        while self.tops[-1] < len(grams):
            self.tops.append(max(self.tops[-1] + 1, 100 * self.tops[-1] // self.percent))
        own, out = int(np.searchsorted(self.tops, len(grams))), []
        mixed = mix(grams)
        for size_class in (own, own - 1)[:own]:
            most = self.differences(size_class)
            count = most + 1 + most // 8
            part = ((grams >> np.uint64(33)) % np.uint64(count)).astype(np.int64)
            sums = np.zeros(count, np.uint64)
            np.add.at(sums, part, mixed)
            full = np.flatnonzero(sums)
            if len(full) <= most:
                full = np.arange(count)
            out.append(mix(sums[full] + mix((full + (size_class << 32)).astype(np.uint64))))
        return np.concatenate(out)


class Bands:
    """Bands of minimum hashes: sets share one with a chance that falls steeply with their similarity."""

    def __init__(self, percent: int, rows: int = 6, missed: float = 1e-7):
        count = int(np.ceil(np.log(missed) / np.log(1 - (percent / 100)**rows)))
        factors = np.random.default_rng(60).integers(0, 2**63, count * rows, dtype=np.uint64)
        self.factors, self.shape = factors * np.uint64(2) + np.uint64(1), (count, rows)

    def signatures(self, grams: np.ndarray) -> np.ndarray:
        least = np.full(len(self.factors), np.iinfo(np.uint64).max, np.uint64)
        for begin in range(0, len(grams), 256):
            np.minimum(least, (grams[begin:begin + 256, None] * self.factors).min(axis=0), out=least)
        places = np.arange(len(least), dtype=np.uint64).reshape(self.shape)
        return mix(mix(least.reshape(self.shape) + places).sum(axis=1))


def _set_rows(batches, width: int):
    for batch in batches:
        sets = list(shingle_sets(batch.column(1), width))
        sizes = np.array([len(x) for x in sets], np.int64)
        keys = np.array([mix(mix(x).sum(keepdims=True) + np.uint64(len(x)))[0] if len(x) else 0 for x in sets],
                        np.uint64)
        yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(2), pa.array(sizes), pa.array(keys.view(np.int64))],
                                         ["id", "row_key", "n_shingles", "set_key"])


def _signature_rows(batches, width: int, percent: int, remembered: int = 1 << 20):
    parts, seen = Parts(percent) if percent >= 90 else Bands(percent), set()
    for batch in batches:
        found, owners = [np.zeros(0, np.uint64)], [np.zeros(0, np.uint64)]
        for grams in shingle_sets(batch.column(0), width):
            if len(grams):
                key = mix(mix(grams).sum(keepdims=True) + np.uint64(len(grams)))
                if int(key[0]) in seen:  # equal sets have equal signatures
                    continue
                if len(seen) == remembered:
                    seen.clear()
                seen.add(int(key[0]))
                found.append(parts.signatures(grams))
                owners.append(np.repeat(key, len(found[-1])))
        yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(x).view(np.int64)) for x in (found, owners)],
                                         ["signature", "set_key"])


class InvertedLists:
    """Which of some sets hold each n-gram, searchable for sets with a given overlap."""

    def __init__(self, sets: list[np.ndarray], members: np.ndarray):
        self.members = members
        self.sizes = np.array([len(sets[i]) for i in members])
        grams = np.concatenate([sets[i] for i in members])
        self.grams, token = np.unique(grams, return_inverse=True)
        owner = np.repeat(np.arange(len(members)), self.sizes)
        self.pairs = owner * len(self.grams) + token  # sorted, as each set is
        order = np.argsort(token, kind="stable")
        self.lists = owner[order]
        self.first = np.concatenate(([0], np.cumsum(np.bincount(token, minlength=len(self.grams)))))

    def linked(self, grams: np.ndarray, percent: int, open_sets: np.ndarray) -> np.ndarray:
        """Those of open_sets (flags by set) whose similarity to `grams` reaches percent."""
        at = np.searchsorted(self.grams, grams)
        at[at == len(self.grams)] = 0
        tokens = at[self.grams[at] == grams]
        lengths = self.first[tokens + 1] - self.first[tokens]
        needed = -(-percent * len(grams) // 100)
        if len(tokens) < needed:
            return np.zeros(0, np.int64)
        by_length = np.argsort(lengths, kind="stable")
        probed = min(needed - 1, int(needed / (1 + 0.1 * np.log2(1 + lengths.max()))))
        merged, long = tokens[by_length[:len(tokens) - probed]], tokens[by_length[len(tokens) - probed:]]
        spans = self.first[merged + 1] - self.first[merged]
        starts = np.repeat(self.first[merged] - np.concatenate(([0], np.cumsum(spans)[:-1])), spans)
        overlap = np.bincount(self.lists[starts + np.arange(len(starts))], minlength=len(self.members))
        near = np.flatnonzero((overlap >= needed - probed) & open_sets[self.members])
        for part in np.array_split(near, 1 + len(near) * len(long) // 1_000_000):
            wanted = part[:, None] * len(self.grams) + np.sort(long)[None, :]
            found = np.minimum(np.searchsorted(self.pairs, wanted), len(self.pairs) - 1)
            overlap[part] += (self.pairs[found] == wanted).sum(axis=1)
        union = self.sizes[near] + len(grams) - overlap[near]
        return self.members[near[100 * overlap[near] >= percent * union]]


def linked_groups(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """For each set the number of the first set that it reaches over links."""
    group = np.full(len(sets), -1)
    is_open = np.ones(len(sets), bool)
    index = InvertedLists(sets, np.arange(len(sets)))
    left = len(sets)
    for seed in range(len(sets)):
        if not is_open[seed]:
            continue
        group[seed], is_open[seed], todo = seed, False, [seed]
        left -= 1
        while todo and left:
            found = index.linked(sets[todo.pop()], percent, is_open)
            group[found], is_open[found] = seed, False
            left -= len(found)
            todo.extend(found)
            if 0 < left < len(index.members) // 2:
                index = InvertedLists(sets, np.flatnonzero(is_open))
    return group


def _search(table, width, percent):
    keys, sets = [], []
    expected = table.column("set_key").to_pylist()
    seen = set()
    for key, grams in zip(expected, shingle_sets(table.column("text").combine_chunks(), width)):
        if key not in seen and len(grams):
            seen.add(key)
            keys.append(key)
            sets.append(grams)
    group = linked_groups(sets, percent) if sets else []
    return pa.table({"a": pa.array(keys, pa.int64()), "b": pa.array([keys[g] for g in group], pa.int64())})


def jaccard_groups(docs: DataFrame, width: int = 5, percent: int = 80, id_column: str = "doc_id",
                   text_column: str = "text") -> DataFrame:
    """Group documents whose sets of `width`-word n-grams are similar.

    Two documents link when 100 * shared n-grams >= percent * all n-grams of
    both. Returns one row per input row: the id, n_shingles (size of its set)
    and component_id (the smallest id reachable over links, its own included).
    Words are runs of non-space characters, A-Z in lower case. A text of fewer
    words than `width` counts as one n-gram. Null, empty and blank texts have
    no n-grams and link with nothing; rows that repeat an id keep a row each. No
    link is lost from 90 percent on; see above for lower thresholds.
    """
    ids, texts = F.col(id_column).alias("id"), F.col(text_column).alias("text")
    kind = docs.schema[id_column].dataType.simpleString()
    row_key = F.xxhash64(id_column, text_column).alias("row_key")  # ids may repeat with other texts, or be null
    sets = freeze(docs.select(ids, texts, row_key).mapInArrow(
        partial(_set_rows, width=width), f"id {kind}, row_key long, n_shingles long, set_key long"))
    signatures = docs.select(texts).mapInArrow(
        partial(_signature_rows, width=width, percent=percent), "signature long, set_key long")
    shared = (signatures.withColumn("b", F.min("set_key").over(Window.partitionBy("signature")))
              .filter("set_key != b").select(F.col("set_key").alias("a"), "b"))
    candidates = components(shared)

    firsts = sets.filter("n_shingles > 0").groupBy("set_key").agg(F.min("id").alias("id"), F.min("row_key").alias("row_key"))
    lengths = docs.select(row_key, texts, F.octet_length(text_column).alias("bytes"))
    held = (firsts.join(candidates, firsts.set_key == candidates.node)
            .select("row_key", "set_key", "component").join(lengths, "row_key"))
    sizes = (held.groupBy("component").agg(F.sum("bytes").alias("bytes"))
             .select("component", F.ceil(F.col("bytes") / BLOCK_BYTES).cast("int").alias("blocks")))
    large = freeze(sizes.filter("blocks > 1"))
    is_split = large.limit(1).count() > 0
    if is_split:
        own = F.pmod(F.xxhash64("set_key"), F.col("blocks")).cast("int")
        held = (held.join(large, "component", "left").withColumn("own", F.coalesce(own, F.lit(0)))
                .withColumn("other", F.explode(F.sequence(F.lit(0), F.coalesce(F.col("blocks") - 1, F.lit(0)))))
                .withColumn("low", F.least("own", "other")).withColumn("high", F.greatest("own", "other")))
    keys = ["component", "low", "high"] if is_split else ["component"]
    links = (held.select(*keys, "set_key", "text").groupBy(*keys)
             .applyInArrow(lambda table: _search(table, width, percent), "a long, b long"))
    links = components(links) if is_split else links.select(F.col("a").alias("node"), F.col("b").alias("component"))

    groups = (firsts.join(links, firsts.set_key == links.node, "left")
              .select("set_key", "id", F.coalesce("component", "set_key").alias("group")))
    least = groups.groupBy("group").agg(F.min("id").alias("component_id"))
    named = groups.join(least, "group").select("set_key", "component_id")
    return (sets.join(named, "set_key", "left")
            .select(F.col("id").alias(id_column), "n_shingles",
                    F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("id")).alias("component_id")))


def near_duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents that share 90 % of their three-word sequences."""
    return jaccard_groups(read_table(spark, root, "documents"), 3, 90)
