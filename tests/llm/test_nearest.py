import os

import numpy as np
import pytest

from fairvalue.llm import nearest
from fairvalue.sources.tables import read_table


def exact(ids, vectors, queries, count):
    products = vectors[queries] @ vectors.T
    products[np.arange(len(queries)), queries] = -np.inf
    return {int(ids[q]): ids[np.argsort(-row, kind="stable")[:count]].tolist() for q, row in zip(queries, products)}


def test_recall_on_all_rows(spark):
    table = read_table(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1"), "embeddings")
    rows = table.orderBy("vec_id").toPandas()
    vectors = np.array(rows.embedding.tolist(), float)
    wanted = exact(rows.vec_id.to_numpy(), vectors, np.flatnonzero(rows.vec_id % 20 == 0), 20)
    found = {}
    for row in nearest.nearest_neighbours(table, "vec_id % 20 = 0", lists=40, beam=16).collect():
        found.setdefault(row.query_id, []).append(row.vec_id)
    assert found.keys() == wanted.keys() and all(len(x) == 20 for x in found.values())
    assert np.mean([len(set(found[q]) & set(wanted[q])) / 20 for q in wanted]) >= 0.9


@pytest.mark.parametrize("part", [4000, 7])
def test_odd_vectors_ties_and_few_candidates(spark, monkeypatch, part):
    monkeypatch.setattr(nearest, "PART", part)
    rows = [(i, [1.0, 2.0]) for i in range(1, 31)] + [(0, [1.0, 0.0]), (40, None), (41, [0.0, 0.0]), (42, [1.0, None]),
            (43, [float("nan"), 1.0]), (44, [float("inf"), 1.0]), (45, [1.0]), (1, [1.0, 2.0]), (None, [1.0, 2.0])]
    table = spark.createDataFrame([(a, b, "x") for a, b in rows], "vec_id long, embedding array<double>, rank string")
    got = nearest.nearest_neighbours(table, "vec_id in (0, 40, 41)", 5).orderBy("rank").collect()
    assert [tuple(r) for r in got] == [(0, i, i, 1.0) for i in range(1, 6)]
    assert nearest.nearest_neighbours(table.filter("vec_id < 3"), "vec_id = 0", 5).count() == 2
    assert nearest.nearest_neighbours(table.limit(0), "vec_id = 0").count() == 0


def test_remote_queries_and_vectors_of_all_lengths(spark):
    rng = np.random.default_rng(3)
    vectors = rng.normal(size=(4000, 8)) * 0.1 + np.eye(8)[0]
    vectors[:2] = rng.normal(size=(2, 8)) * 0.001 - np.eye(8)[0]  # far from all others
    vectors[2000:] = rng.normal(size=(2000, 8)) * rng.lognormal(0, 1, 2000)[:, None]
    for few, rows in ((True, vectors[:2000]), (False, vectors)):
        table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(rows)], "vec_id long, embedding array<double>")
        wanted = exact(np.arange(len(rows)), rows, np.arange(0, len(rows), 20), 20)
        found = {q: [] for q in wanted}
        for row in nearest.nearest_neighbours(table, "vec_id % 20 = 0").collect():
            found[row.query_id].append(row.vec_id)
        assert all(len(x) == 20 for x in found.values())
        assert few or np.mean([len(set(found[q]) & set(wanted[q])) / 20 for q in wanted]) >= 0.9


def test_graph_search_visits_the_nearest_centroids():
    points = np.random.default_rng(2).normal(size=(64, 8))
    graph = nearest.CentroidGraph(points)
    near, _ = graph.search(points[:20] + 0.01, 8)
    wanted = np.argsort(nearest.squared_distances(points[:20] + 0.01, points), axis=1)[:, :8]
    assert np.mean([len(set(a) & set(b)) / 8 for a, b in zip(near, wanted)]) > 0.95
