import itertools
import random
import re

import numpy as np
import pytest

from fairvalue.llm import jaccard_join
from fairvalue.llm.graph import components


def brute_force(rows, width, percent):
    sets = []
    for _, text in rows:
        words = re.findall(r"[^ \t-\r]+", re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))
        grams = {tuple(words[i:i + width]) for i in range(len(words) - width + 1)} or ({tuple(words)} if words else set())
        sets.append(grams)
    group = list(range(len(rows)))

    def root(i):
        while group[i] != i:
            i = group[i]
        return i

    for i, j in itertools.combinations(range(len(rows)), 2):
        if sets[i] and sets[j] and 100 * len(sets[i] & sets[j]) >= percent * len(sets[i] | sets[j]):
            group[root(j)] = root(i)
    least = {}
    for i, (key, _) in enumerate(rows):
        least[root(i)] = min(key, least.get(root(i), key))
    return sorted((key, len(sets[i]), least[root(i)]) for i, (key, _) in enumerate(rows))


def made_up_rows(seed):
    rng = random.Random(seed)
    vocabulary = ["w%d" % i for i in range(60)] + ["é", "ß,", "The"]
    texts = [None, "", " \n\t ", "one", "One", "one two", "ONE  two", "a a a a a a a", "a a a a a"]
    for size in (4, 12, 25, 60, 200):
        for _ in range(4):
            base = [rng.choice(vocabulary) for _ in range(size)]
            for changes in (0, 0, 1, 1, 2, 3, 6):
                copy = list(base)
                for _ in range(changes):
                    copy[rng.randrange(len(copy))] = rng.choice(vocabulary)
                texts.append(" ".join(copy))
    rng.shuffle(texts)
    return list(enumerate(texts, 5))


@pytest.mark.parametrize("width, percent, block_bytes", [(3, 90, 32 << 20), (5, 80, 32 << 20), (3, 80, 1500)])
def test_groups_equal_those_of_all_pairs(spark, monkeypatch, width, percent, block_bytes):
    monkeypatch.setattr(jaccard_join, "BLOCK_BYTES", block_bytes)
    rows = made_up_rows(width * percent)
    docs = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, component_id string")
    got = jaccard_join.jaccard_groups(docs, width, percent)
    assert sorted(map(tuple, got.collect())) == brute_force(rows, width, percent)


def test_empty_table_and_repeated_rows(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert jaccard_join.jaccard_groups(empty).count() == 0
    twice = spark.createDataFrame([(3, "a b c d e f"), (3, "a b c d e f"), (1, "a b c d e f"), (2, None)],
                                  "doc_id long, text string")
    assert sorted(map(tuple, jaccard_join.jaccard_groups(twice).collect())) == [(1, 2, 1), (2, 0, 2), (3, 2, 1), (3, 2, 1)]


def test_repeated_ids_with_other_texts_keep_their_links(spark):
    rows = [(i // 3, text) for i, text in made_up_rows(7)]
    got = jaccard_join.jaccard_groups(spark.createDataFrame(rows, "doc_id long, text string"), 3, 90)
    assert sorted(map(tuple, got.collect())) == brute_force(rows, 3, 90)


def test_components_of_a_long_path(spark):
    steps = np.random.default_rng(1).permutation(40)
    edges = spark.createDataFrame([(int(a), int(b)) for a, b in zip(steps, steps[1:])] + [(50, 51)], "a long, b long")
    assert dict(components(edges).collect()) == {**{i: 0 for i in range(40)}, 50: 50, 51: 50}
