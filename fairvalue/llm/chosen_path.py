"""Near-duplicate documents by chosen paths: similar sets walk down random trees together.

At each node of a tree a hash picks about 1.5 of a set's n-grams, whatever its size, and
each leads the set on to a child. Similar sets share most of their n-grams, so often pick one in
common. Trees are independent; there are enough for any linked pair to meet with the recall asked for.

1. Sets that meet in a small node are compared exhaustively, by sketches of 128 bits.
2. In a large node every set is compared with one pivot. Sets close to it are linked to it
   and stay behind, as whatever they resemble is linked to it too. The others branch further down,
   unless all sets of the node are tied to the pivot already.
3. Links of sketches only make candidate groups. Within these, links are confirmed on full sets.
   Large candidate groups are cut into parts, and what no part links to the main group is compared
   with all parts.

Equal sets are collapsed first.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import chain
from math import ceil, exp, log

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fairvalue.llm.graph import components
from fairvalue.llm.jaccard_join import linked_groups, shingle_sets
from fairvalue.llm.joins import join_groups
from fairvalue.llm.texts import mix
from fairvalue.session import freeze, store
from fairvalue.sources.tables import read_table

#: N-grams picked at a node, on average; levels walked before sets are first compared, and between later comparisons.
PICKED, FIRST_LEVELS, MORE_LEVELS = 1.5, 3, 2
#: Most sets of a node that are compared exhaustively, and rounds after which pivots take all that is left.
NODE_SETS, ROUNDS = 256, 6
#: Bytes of text whose links one task confirms.
PART_BYTES = 16 << 20

_FACTORS = np.random.default_rng(12).integers(0, 2**63, 128, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
NODE_SCHEMA = "node long, set_key long, s0 long, s1 long"


def trees_for(percent: int, recall: float) -> int:
    """How many trees let a pair at the threshold meet with the given chance."""
    together = 1.0
    for _ in range(FIRST_LEVELS):
        together = 1 - exp(-PICKED * percent / 100 * together)
    return ceil(log(1 - recall) / log(1 - together))


def key_of(grams: np.ndarray) -> np.ndarray:
    """One number for a whole set."""
    return mix(mix(grams).sum(keepdims=True) + np.uint64(len(grams)))


def branch(grams: np.ndarray, nodes: np.ndarray, levels: int) -> np.ndarray:
    """Nodes that a set reaches from others, some levels further down."""
    limit = np.uint64(min(2**64 - 1, int(PICKED * 2**64 / len(grams))))
    for _ in range(levels):
        found = [np.zeros(0, np.uint64)]
        for begin in range(0, len(grams), 1 << 14):
            steps = mix(nodes[:, None] + mix(grams[begin:begin + (1 << 14)])[None, :])
            found.append(steps[steps <= limit])
        nodes = mix(np.concatenate(found) + np.uint64(1))
    return np.unique(nodes)


def sketch(grams: np.ndarray) -> np.ndarray:
    """128 bits, each the last bit of a smallest hash: two sets agree in (1 + similarity) / 2 of them."""
    least = np.full(128, np.iinfo(np.uint64).max, np.uint64)
    for begin in range(0, len(grams), 256):
        hashes = grams[begin:begin + 256, None] * _FACTORS
        np.minimum(least, (hashes ^ (hashes >> np.uint64(32))).min(axis=0), out=least)
    return np.packbits((mix(least) & np.uint64(1)).astype(np.uint8)).view(np.int64)


def _node_rows(grams: np.ndarray, key: np.ndarray, nodes: np.ndarray) -> np.ndarray:
    rows = np.empty((len(nodes), 4), np.int64)
    rows[:, 0], rows[:, 1], rows[:, 2:] = nodes.view(np.int64), key.view(np.int64), sketch(grams)
    return rows


def _node_batch(found: list[np.ndarray]) -> pa.RecordBatch:
    rows = np.concatenate([np.zeros((0, 4), np.int64), *found])
    return pa.RecordBatch.from_arrays([pa.array(np.ascontiguousarray(c)) for c in rows.T], ["node", "set_key", "s0", "s1"])


def _first_nodes(batches: Iterator[pa.RecordBatch], width: int, trees: int, remembered: int = 1 << 20):
    roots, seen = mix(np.arange(1, trees + 1, dtype=np.uint64)), set()
    for batch in batches:
        found = []
        for grams in shingle_sets(batch.column(0), width):
            if len(grams):
                key = key_of(grams)
                if int(key[0]) not in seen:
                    if len(seen) == remembered:
                        seen.clear()
                    seen.add(int(key[0]))
                    found.append(_node_rows(grams, key, branch(grams, roots, FIRST_LEVELS)))
        yield _node_batch(found)


def _further_nodes(batches: Iterator[pa.RecordBatch], width: int):
    for batch in batches:
        found = []
        for grams, nodes in zip(shingle_sets(batch.column(0), width), batch.column(1)):
            nodes = np.array(nodes.as_py(), np.int64).view(np.uint64)
            found.append(_node_rows(grams, key_of(grams), branch(grams, nodes, MORE_LEVELS)))
        yield _node_batch(found)


def _linked_in_nodes(rows: np.ndarray, least_agreeing: float) -> np.ndarray:
    """Compare the sets of each node, all with all; returns each linked set with the first that it reaches."""
    first, links = np.arange(len(rows)), [np.zeros((2, 0), np.int64)]
    for apart in range(1, len(rows)):
        low = np.flatnonzero(rows[apart:, 0] == rows[:-apart, 0])
        if not len(low):
            break
        links.append(np.stack([low, low + apart])[:, _agreeing(rows[low], rows[low + apart]) >= least_agreeing])
    low, high = np.concatenate(links, axis=1)
    while (first[low] != first[high]).any():
        least = np.minimum(first[low], first[high])
        np.minimum.at(first, low, least)
        np.minimum.at(first, high, least)
    linked = np.flatnonzero(first != np.arange(len(rows)))
    return np.stack([rows[linked, 1], rows[first[linked], 1]], axis=1)


def _agreeing(rows: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Bits in which the sketches agree."""
    return 128 - np.bitwise_count((rows[:, 2:] ^ others[:, 2:]).view(np.uint64)).sum(axis=1).astype(np.int64)


def _meetings(batches: Iterator[pa.RecordBatch], least_agreeing: float, node_sets: int) -> Iterator[pa.RecordBatch]:
    """Links within small nodes, and each set of a large node with the node's first; rows come ordered by node.

    Returns a, b, and for large nodes also node and agreeing. At most one small node waits for further rows.
    """
    def with_pivot(rows, pivot):
        return pa.RecordBatch.from_arrays(
            [pa.array(rows[:, 1]), pa.array(np.full(len(rows), pivot[0, 1])), pa.array(rows[:, 0].copy()),
             pa.array(_agreeing(rows, pivot))], ["a", "b", "node", "agreeing"])

    held, pivot = np.zeros((0, 4), np.int64), None
    for batch in chain(batches, [None]):
        rows = held if batch is None else np.concatenate([held, np.stack([c.to_numpy() for c in batch.columns], axis=1)])
        if not len(rows):
            continue
        starts = np.flatnonzero(np.concatenate(([True], rows[1:, 0] != rows[:-1, 0])))
        counts = np.diff(np.append(starts, len(rows)))
        is_large = counts > node_sets
        is_large[0] |= pivot is not None and rows[0, 0] == pivot[0, 0]
        for start, count in zip(starts[is_large], counts[is_large]):
            if pivot is None or rows[start, 0] != pivot[0, 0]:
                pivot = rows[start:start + 1]
            yield with_pivot(rows[start:start + count], pivot)
        waits = batch is not None and not is_large[-1]
        held = rows[starts[-1]:] if waits else rows[:0]
        small = np.repeat(~is_large & (counts > 1), counts)
        if waits:
            small[starts[-1]:] = False
        links = _linked_in_nodes(rows[small], least_agreeing)
        none = pa.nulls(len(links), pa.int64())
        yield pa.RecordBatch.from_arrays([pa.array(links[:, 0].copy()), pa.array(links[:, 1].copy()), none, none],
                                         ["a", "b", "node", "agreeing"])


def _candidates(texts: DataFrame, representatives: DataFrame, width: int, percent: int, recall: float, node_sets: int) -> DataFrame:
    """Pairs of set keys that tie all linked sets together: a, b."""
    def agreeing(similarity):
        return 64 * (1 + max(similarity, 0.3))

    apart = 1 - percent / 100
    near, close = agreeing(1 - 3 * apart), agreeing(1 - 1.25 * apart)
    nodes = texts.select("text").mapInArrow(partial(_first_nodes, width=width, trees=trees_for(percent, recall)), NODE_SCHEMA)
    links = None
    for number in range(1, ROUNDS + 1):
        met = store(nodes.repartition("node").sortWithinPartitions("node", "set_key")
                    .mapInArrow(partial(_meetings, least_agreeing=near, node_sets=node_sets), "a long, b long, node long, agreeing long"))
        large = met.filter("node is not null")
        is_last = number == ROUNDS or not large.limit(1).count()
        found = met.filter(F.col("node").isNull() | (F.col("agreeing") >= near) | F.lit(is_last)).select("a", "b")
        links = found if links is None else links.union(found)
        if is_last:
            return links.filter("a != b").distinct()
        # Nodes whose sets are all tied to the pivot have nothing left to find.
        open_nodes = large.filter(F.col("agreeing") < near).select("node").distinct()
        left = (large.filter(F.col("agreeing") < close).join(open_nodes, "node", "left_semi")
                .groupBy(F.col("a").alias("set_key")).agg(F.collect_set("node").alias("nodes")))
        # Only sets of this round can be in a later one. Stored, the keys have a known size, so that few of them spare the texts a shuffle.
        texts = store(store(left.join(representatives, "set_key").select("row_key", "nodes")).join(texts, "row_key"))
        nodes = texts.select("text", "nodes").mapInArrow(partial(_further_nodes, width=width), NODE_SCHEMA)
        texts = texts.drop("nodes")
    return links


def _distinct_sets(table: pa.Table, width: int) -> tuple[list[int], list[np.ndarray]]:
    found = {}
    for key, grams in zip(table.column("set_key").to_pylist(), shingle_sets(table.column("text").combine_chunks(), width)):
        found.setdefault(key, grams)
    return list(found), list(found.values())


def _links(keys: list[int], groups) -> pa.Table:
    return pa.table({"a": pa.array(keys, pa.int64()), "b": pa.array([keys[g] for g in groups], pa.int64())})


def _confirm(table: pa.Table, width: int, percent: int) -> pa.Table:
    """Each set with the first one that it reaches over links."""
    keys, sets = _distinct_sets(table, width)
    return _links(keys, linked_groups(sets, percent))


def _confirm_strays(part: pa.Table, strays: pa.Table, width: int, percent: int) -> pa.Table:
    """Links between some sets and those of one part."""
    if not len(strays) or not len(part):
        return _links([], [])
    return _confirm(pa.concat_tables([strays.select(["set_key", "text"]), part.select(["set_key", "text"])]), width, percent)


def _deal(texts: DataFrame, part_bytes: int, part: str, parts: str) -> DataFrame:
    """Deal the texts of each candidate group over parts of about so many bytes."""
    sizes = store(texts.groupBy("component").agg(F.ceil((F.sum(F.octet_length("text")) + 1) / part_bytes).alias(parts)))
    return join_groups(texts, sizes, ["component"]).withColumn(part, F.pmod(F.xxhash64("set_key", F.lit(part)), F.col(parts)))


def _confirmed_links(held: DataFrame, width: int, percent: int, part_bytes: int) -> DataFrame:
    """Links on full sets within candidate groups: held has component, set_key, text. Returns node, component."""
    def confirm(texts: DataFrame, part: str) -> DataFrame:
        return store(texts.select("component", part, "set_key", "text").groupBy("component", part)
                     .applyInArrow(lambda t: _confirm(t, width, percent), "a long, b long"))

    held = store(_deal(held, part_bytes, "part", "parts"))
    links = confirm(held, "part")
    split = held.filter("parts > 1")
    if not split.limit(1).count():
        return links.select(F.col("a").alias("node"), F.col("b").alias("component"))

    # The first sets of the parts' own groups are compared too; this joins most of what belongs together.
    heads = split.join(links.select(F.col("b").alias("set_key")).distinct(), "set_key", "left_semi").drop("part", "parts")
    links = links.union(confirm(_deal(heads, part_bytes, "head", "heads"), "head"))
    grouped = (split.select("component", "set_key")
               .join(components(links).select(F.col("node").alias("set_key"), F.col("component").alias("group")), "set_key", "left")
               .withColumn("group", F.coalesce("group", "set_key")))
    main = (grouped.groupBy("component", "group").agg(F.count("*").alias("n"))
            .groupBy("component").agg(F.max_by("group", F.struct("n", "group")).alias("main")))
    strays = join_groups(grouped, main, ["component"]).filter("group != main").select("set_key")

    # A missing link has an end outside the main group, so only such sets must meet all parts.
    strays = store(_deal(split.join(strays, "set_key", "left_semi").drop("part"), part_bytes, "chunk", "chunks"))
    meeting = strays.groupBy("component", F.col("chunk").alias("met")).count()
    every_part = F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)).alias("part")
    keys = ["component", "part", "chunk"]
    late = (split.join(meeting.withColumnRenamed("met", "chunk"), "component").select(*keys, "set_key", "text").groupBy(*keys)
            .cogroup(strays.select("component", every_part, "chunk", "set_key", "text").groupBy(*keys))
            .applyInArrow(lambda part, stray: _confirm_strays(part, stray, width, percent), "a long, b long"))
    return components(links.union(late))


def _set_sizes(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sets = list(shingle_sets(batch.column(2), width))
        keys = np.concatenate([np.zeros(0, np.uint64), *(key_of(x) for x in sets)])
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), batch.column(1), pa.array(np.array([len(x) for x in sets], np.int64)), pa.array(keys.view(np.int64))],
            ["id", "row_key", "n_shingles", "set_key"])


def similar_groups(docs: DataFrame, width: int = 5, percent: int = 80, recall: float = 0.999999, node_sets: int = NODE_SETS,
                   part_bytes: int = PART_BYTES) -> DataFrame:
    """Group documents whose sets of `width`-word n-grams are similar, and keep one of each group.

    docs: doc_id, text; other columns are ignored. Two documents link when 100 * shared
    n-grams >= percent * all n-grams of both; a pair right at the threshold is found with a
    chance of `recall`, more similar ones with a higher one, and no link is made that full sets do not
    confirm. Returns one row per input row: doc_id, n_shingles, component_id (the smallest id reachable
    over links) and kept (whether that is its own). Words are runs of non-space characters, A-Z
    in lower case; fewer than `width` words count as one n-gram. Null, empty and blank texts link
    with nothing. Rows that repeat an id keep a row each; a null id is the smallest only among nulls.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    texts = docs.select("doc_id", F.xxhash64("doc_id", "text").alias("row_key"), "text")
    sets = store(texts.mapInArrow(partial(_set_sizes, width=width), f"id {kind}, row_key long, n_shingles long, set_key long"))
    firsts = store(sets.filter("n_shingles > 0").groupBy("set_key").agg(F.min("id").alias("id"), F.min("row_key").alias("row_key")))
    representatives = firsts.select("set_key", "row_key")
    candidates = components(_candidates(texts.select("row_key", "text"), representatives, width, percent, recall, node_sets))
    keys = store(candidates.withColumnRenamed("node", "set_key").join(representatives, "set_key"))
    held = keys.join(texts.select("row_key", "text"), "row_key").select("component", "set_key", "text")
    links = _confirmed_links(held, width, percent, part_bytes)
    groups = (firsts.join(links.withColumnRenamed("node", "set_key"), "set_key", "left")
              .select("set_key", "id", F.coalesce("component", "set_key").alias("group")))
    least = groups.groupBy("group").agg(F.min("id").alias("component_id"))
    named = join_groups(groups, least, ["group"]).select("set_key", "component_id")
    component = F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("id"))
    return (sets.join(named, "set_key", "left")
            .select(F.col("id").alias("doc_id"), "n_shingles", component.alias("component_id"))
            .withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id"))))


def similar_documents(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents that share 80 % of their word pairs."""
    return similar_groups(read_table(spark, root, "documents"), 2, 80)
