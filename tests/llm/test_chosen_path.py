"""Chosen-path groups against a comparison of all pairs; texts are made up of random words."""

import numpy as np
import pytest

from fairvalue.llm import chosen_path
from tests.llm.test_jaccard_join import brute_force, made_up_rows


def grouped(rows):
    return sorted((r.doc_id, r.n_shingles, r.component_id) for r in rows)


@pytest.mark.parametrize("width, percent, node_sets, part_bytes", [(2, 80, 256, 16 << 20), (2, 80, 4, 3000), (5, 90, 256, 2000)])
def test_groups_equal_those_of_all_pairs(spark, width, percent, node_sets, part_bytes):
    rows = made_up_rows(width * percent)
    docs = spark.createDataFrame([(i, t, 1) for i, t in rows], "doc_id long, text string, component long")
    got = chosen_path.similar_groups(docs, width, percent, node_sets=node_sets, part_bytes=part_bytes).collect()
    assert grouped(got) == brute_force(rows, width, percent)
    assert all(r.kept == (r.doc_id == r.component_id) for r in got)


def test_sketches_follow_similarity():
    grams = np.random.default_rng(1).integers(0, 2**63, 1200, dtype=np.uint64)
    for shared, low, high in ((1000, 128, 128), (800, 100, 124), (0, 40, 88)):
        other = np.concatenate([grams[:shared], grams[1000:1000 + (1000 - shared) // 5]]) if shared else grams[1000:]
        differing = int(np.bitwise_count((chosen_path.sketch(grams[:1000]) ^ chosen_path.sketch(other)).view(np.uint64)).sum())
        assert low <= 128 - differing <= high


def test_pairs_at_the_threshold_meet():
    luck, together = np.random.default_rng(2), 0
    roots = chosen_path.mix(np.arange(1, chosen_path.trees_for(80, 0.999999) + 1, dtype=np.uint64))
    for _ in range(300):
        grams = luck.integers(0, 2**63, 250, dtype=np.uint64)
        one, other = (chosen_path.branch(x, roots, chosen_path.FIRST_LEVELS) for x in (grams, grams[:200]))
        together += len(np.intersect1d(one, other)) > 0
    assert together == 300


def test_empty_table_repeated_and_missing_ids(spark):
    schema = "doc_id long, text string"
    assert chosen_path.similar_groups(spark.createDataFrame([], schema)).collect() == []
    rows = [(1, "a b c"), (1, "a b c"), (1, "x y"), (None, "A b  c"), (None, "q r s"), (0, "x Y"), (2, None)]
    got = chosen_path.similar_groups(spark.createDataFrame(rows, schema), 2).collect()
    assert sorted(map(tuple, got), key=str) == sorted([
        (1, 2, 1, True), (1, 2, 1, True), (1, 1, 0, False), (None, 2, 1, False), (None, 2, None, True), (0, 1, 0, True), (2, 0, 2, True)], key=str)
