"""Approximate nearest neighbours by inner product, over balanced posting lists.

A bounded sample gives the centroids. Every vector goes to the list of its nearest
centroid and, near a boundary, to up to three more. Lists are cut into parts of
about equal size, so a crowded region is many tasks instead of one. A query walks
a graph over the centroids to the lists around it, drops those that are much
farther than the nearest, unless the rest may hold too few vectors, and is compared
with every vector in what is left. Only the centroids and their graph, whose size is
a parameter, are held by each task.

Lists are chosen by distance, after one more component has given all vectors the
same length: the nearest vectors are then those with the largest inner products.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fairvalue.session import freeze
from fairvalue.sources.tables import read_table

#: Vectors the centroids are fitted on.
SAMPLE = 20_000
#: Vectors, and queries, that one task compares.
PART = 4_000


def squared_distances(vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return ((vectors**2).sum(1)[:, None] - 2 * vectors @ centroids.T + (centroids**2).sum(1)).clip(0)


def fit_centroids(sample: np.ndarray, count: int, rounds: int = 10) -> np.ndarray:
    centroids = sample[np.random.default_rng(0).choice(len(sample), count, replace=False)]
    for _ in range(rounds):
        nearest = squared_distances(sample, centroids).argmin(1)
        for k in np.unique(nearest):
            centroids[k] = sample[nearest == k].mean(0)
    return centroids


class CentroidGraph:
    """Centroids linked to their nearest ones, and these back to them, searched best first."""

    def __init__(self, centroids: np.ndarray, degree: int = 16):
        self.centroids = centroids
        near = np.argsort(squared_distances(centroids, centroids), axis=1)[:, 1:degree + 1]
        linked = np.zeros((len(centroids), len(centroids)), bool)
        linked[np.arange(len(centroids))[:, None], near] = True
        linked |= linked.T  # else no link leads to remote ones
        most = linked.sum(1).max()
        own = np.arange(len(centroids))[:, None]
        order = np.argsort(~linked, axis=1, kind="stable")[:, :most]
        self.links = np.where(np.take_along_axis(linked, order, axis=1), order, own)

    def search(self, vectors: np.ndarray, beam: int) -> tuple[np.ndarray, np.ndarray]:
        """Up to `beam` centroids close to each vector, nearest first, with squared distances (else infinite)."""
        n, k = len(vectors), len(self.centroids)
        beam, rows = min(beam, k), np.arange(len(vectors))
        known, open_ = np.full((n, k), np.inf), np.ones((n, k), bool)
        entries = np.linspace(0, k - 1, min(k, 8)).astype(int)  # several, as the graph may have separate parts
        known[:, entries] = squared_distances(vectors, self.centroids[entries])
        while True:
            limit = np.partition(known, beam - 1, axis=1)[:, beam - 1]
            waiting = np.where(open_, known, np.inf)
            best = waiting.argmin(1)
            active = np.flatnonzero((waiting[rows, best] <= limit) & np.isfinite(waiting[rows, best]))
            if not len(active):
                break
            open_[active, best[active]] = False
            near = self.links[best[active]]
            gaps = ((vectors[active, None, :] - self.centroids[near])**2).sum(2)
            known[active[:, None], near] = gaps
        order = np.argsort(known, axis=1, kind="stable")[:, :beam]
        return order, np.take_along_axis(known, order, axis=1)


def inner_products(queries: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Row by row, summed in order of the components: equal vectors get equal products."""
    total = np.zeros(len(queries))
    for k in range(queries.shape[1]):
        total += queries[:, k] * vectors[:, k]
    return total


def _matrix(column) -> np.ndarray:
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1).astype(np.float64)


def of_one_length(vectors: np.ndarray, longest: float) -> np.ndarray:
    """Vectors divided by the longest length, with a component that fills each up to length 1."""
    vectors = vectors / longest
    return np.column_stack([vectors, np.sqrt((1 - (vectors**2).sum(1)).clip(0))])


def _compare(left: pa.Table, right: pa.Table, count: int) -> pa.Table:
    """The nearest `count` vectors of one part for each query, all ties at the end included."""
    out: list[list[np.ndarray]] = [[np.zeros(0, np.int64)], [np.zeros(0, np.int64)], [np.zeros(0)]]
    if len(left) and len(right):
        query_ids, vector_ids = left.column("vec_id").to_numpy(), right.column("vec_id").to_numpy()
        queries, vectors = _matrix(left.column("vector")), _matrix(right.column("vector"))
        size = np.sqrt((vectors**2).sum(1).max())
        for begin in range(0, len(queries), 500):
            block, ids = queries[begin:begin + 500], query_ids[begin:begin + 500]
            rough = np.where(ids[:, None] == vector_ids, -np.inf, block @ vectors.T)
            last = np.partition(rough, -min(count, len(vectors)), axis=1)[:, -min(count, len(vectors))]
            margin = 1e-12 * size * np.sqrt((block**2).sum(1))
            q, v = np.nonzero((rough >= (last - margin)[:, None]) & np.isfinite(rough))
            exact = inner_products(block[q], vectors[v])
            order = np.lexsort((vector_ids[v], -exact, q))
            q, v, exact = q[order], v[order], exact[order]
            keep = np.arange(len(q)) - np.searchsorted(q, q) < count
            for column, value in zip(out, (ids[q[keep]], vector_ids[v[keep]], exact[keep])):
                column.append(value)
    return pa.table(dict(zip(("query_id", "vec_id", "score"), map(np.concatenate, out))))


def usable_vectors(vectors: DataFrame) -> DataFrame:
    """Rows vec_id, vector (doubles), one for each id; without null, zero and non-finite vectors.

    Vectors of another length than the most frequent one are left out as well.
    """
    vector = F.col("embedding").cast("array<double>")
    fine = vectors.select("vec_id", vector.alias("vector")).filter(
        "vec_id is not null and vector is not null and exists(vector, x -> x != 0)"
        " and forall(vector, x -> x is not null and not isnan(x) and abs(x) < double('infinity'))")
    sizes = fine.groupBy(F.size("vector").alias("size")).count().orderBy(F.desc("count"), "size").first()
    return fine.filter(F.size("vector") == (sizes[0] if sizes else 0)).groupBy("vec_id").agg(F.min("vector").alias("vector"))


def nearest_neighbours(vectors: DataFrame, is_query, count: int = 20, lists: int = 64, beam: int = 28,
                       replicas: int = 4, boundary: float = 1.1, pruning: float = 2.0) -> DataFrame:
    """The `count` vectors with the largest inner product found for each query.

    is_query: a condition on vec_id. A vector joins up to `replicas` lists whose
    squared distance is at most `boundary` times the least; a query searches up to
    `beam` lists within `pruning` times the least, and more where these could hold
    fewer than `count` others: only if there are fewer in all, a query gets fewer. Returns query_id, rank (from
    1), vec_id, score (in double precision); ties go to the smaller vec_id, and a
    vector is never its own neighbour. An id that repeats counts once.
    """
    rows = freeze(usable_vectors(vectors))
    schema = "query_id long, rank int, vec_id long, score double"
    sample = rows.orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE).select("vector").toArrow()
    if not len(sample):
        return rows.sparkSession.createDataFrame([], schema)
    length = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x))
    longest = rows.agg(F.max(length)).first()[0]
    sample = of_one_length(_matrix(sample.column(0)), longest)
    graph = rows.sparkSession.sparkContext.broadcast(
        CentroidGraph(fit_centroids(sample, max(1, min(lists, len(sample) // 50)))))

    def routed(choose):
        def rows_of_lists(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for whole in batches:
                for begin in range(0, len(whole), 1000):
                    batch = whole.slice(begin, 1000)
                    row, near = choose(_matrix(batch.column(1)))
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(near), *(c.take(pa.array(row)) for c in batch.columns)], ["list", "vec_id", "vector"])
        return rows_of_lists

    def lists_of_vectors(points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        gaps = squared_distances(of_one_length(points, longest), graph.value.centroids)
        near = np.argsort(gaps, axis=1)[:, :replicas]
        gaps = np.take_along_axis(gaps, near, axis=1)
        row, place = np.nonzero(gaps <= boundary * gaps[:, :1])
        return row, near[row, place]

    layout = "list long, vec_id long, vector array<double>"
    entries = rows.mapInArrow(routed(lists_of_vectors), layout)
    held = {r["list"]: r["n"] for r in entries.groupBy("list").agg(F.count("*").alias("n")).collect()}
    sizes = np.array([held.get(k, 0) for k in range(len(graph.value.centroids))])
    # A vector is in `replicas` lists at most, so this many entries are `count` vectors besides the query.
    enough = replicas * (count + 1)

    def lists_of_queries(points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        points = np.column_stack([points / np.sqrt((points**2).sum(1))[:, None], np.zeros(len(points))])
        near, gaps = graph.value.search(points, beam)
        usable = np.isfinite(gaps)
        before = np.cumsum(sizes[near] * usable, axis=1) - sizes[near] * usable
        row, place = np.nonzero(usable & ((gaps <= pruning * gaps[:, :1] + 1) | (before < enough)))
        few = (sizes[near] * usable).sum(1) < enough
        every, rest = np.flatnonzero(few), ~few[row]
        return (np.concatenate([row[rest], np.repeat(every, len(sizes))]),
                np.concatenate([near[row, place][rest], np.tile(np.arange(len(sizes)), len(every))]))

    queries = rows.filter(is_query).mapInArrow(routed(lists_of_queries), layout)
    parts = entries.groupBy("list").agg(F.ceil(F.count("*") / PART).alias("parts"))
    blocks = queries.groupBy("list").agg(F.ceil(F.count("*") / PART).alias("blocks"))
    layout_of_lists = freeze(parts.join(blocks, "list"))
    own = lambda n: F.pmod(F.xxhash64("vec_id"), F.col(n))
    every = lambda n: F.explode(F.sequence(F.lit(0).cast("long"), F.col(n) - 1))
    entries = entries.join(layout_of_lists, "list").withColumn("part", own("parts")).withColumn("block", every("blocks"))
    queries = queries.join(layout_of_lists, "list").withColumn("part", every("parts")).withColumn("block", own("blocks"))
    keys = ["list", "part", "block"]
    found = (queries.select(*keys, "vec_id", "vector").groupBy(*keys)
             .cogroup(entries.select(*keys, "vec_id", "vector").groupBy(*keys))
             .applyInArrow(lambda a, b: _compare(a, b, count), "query_id long, vec_id long, score double"))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.distinct().withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= count)
            .select("query_id", "rank", "vec_id", "score"))


def nearest_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """Twenty nearest neighbours of every twentieth embedding among all others."""
    return nearest_neighbours(read_table(spark, root, "embeddings"), "vec_id % 20 = 0")
