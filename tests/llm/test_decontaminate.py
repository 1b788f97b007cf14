import hashlib
import random
import re

import numpy as np

from fairvalue.llm.decontaminate import find_contamination, remove_contamination
from fairvalue.llm.fm_index import FMIndex

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def word_list(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def brute_force(docs, items, width):
    windows = {}
    for item, text in items:
        words = word_list(text)
        for i in range(max(1, len(words) - width + 1) if words else 0):
            windows.setdefault(tuple(words[i:i + width]), set()).add(item)
    out = []
    for key, text in docs:
        words, hit, found = word_list(text), set(), set()
        for size in {len(w) for w in windows}:
            for i in range(len(words) - size + 1):
                if items_here := windows.get(tuple(words[i:i + size])):
                    hit.update(range(i, i + size))
                    found |= items_here
        names = ",".join(sorted(map(str, found)))
        out.append((key, len(words), len(hit), len(found), hashlib.sha256(names.encode()).hexdigest(), bool(hit)))
    return sorted(out)


def made_up_texts():
    rng = random.Random(8)
    words = ["a", "b", "the", "É", "x1", "Über", "zz"]
    text = lambda n: "".join(rng.choice(words) + rng.choice([" ", "-", ", ", "\n"]) for _ in range(n))
    items = [(i, text(n)) for i, n in enumerate([3, 4, 4, 6, 12, 25, 30, 10])] + [(20, None), (21, "..."), (22, "zz zz")]
    passages = [x for _, x in items if x]
    docs = [(i, text(rng.randrange(60)) + (rng.choice(passages).upper() if i % 3 else "")) for i in range(80)]
    return docs + [(90, None), (91, ""), (92, "?!"), (93, "zz"), (93, "zz"), (94, "zz zz " * 3000)], items


def test_hits_equal_those_of_a_plain_scan(spark):
    docs, items = made_up_texts()
    frame = spark.createDataFrame([(a, b, "?") for a, b in docs], "doc_id long, text string, spans string")
    bench = spark.createDataFrame(items, "item_id long, text string")
    got = find_contamination(frame, bench, 6)
    assert sorted(tuple(r)[:6] for r in got.collect()) == brute_force(docs, items, 6)
    texts = dict(docs)
    for row in got.collect():
        hit = [texts[row.doc_id].encode()[s.start:s.end].decode() for s in row.spans]
        assert sum(len(word_list(t)) for t in hit) == row.n_hit


def test_passages_are_cut_out_and_clean_texts_stay(spark):
    docs = spark.createDataFrame([(1, "Ünder one, two three four! five.", 0, "x"), (2, "one two four three", 18, None), (3, None, None, "y")],
                                 "doc_id long, text string, n_chars long, item_id string")
    items = spark.createDataFrame([(7, "two three FOUR"), (None, "unrelated")], "item_id long, text string")
    assert sorted(map(tuple, remove_contamination(docs, items).collect())) == [
        (1, "Ünder one, ! five.", 18, "x"), (2, "one two four three", 18, None), (3, None, None, "y")]
    none = spark.createDataFrame([], "item_id long, text string")
    assert [r.contaminated for r in find_contamination(docs, none).collect()] == [False] * 3
    assert find_contamination(docs.limit(0), items).count() == 0


def test_index_counts_and_locates_all_patterns():
    rng = np.random.default_rng(4)
    symbols = np.append(rng.integers(0, 4, 500), 0)
    index = FMIndex(symbols, 4, every=7)
    patterns = np.array([[0, 1, 2], [1, 1, 1], [0, 0, 3], [3, 2, 1]])
    found = {int(k): sorted(index.locate(np.arange(a, b)).tolist()) for k, a, b in zip(*index.search(patterns))}
    for k, pattern in enumerate(patterns):
        wanted = [x for x in pattern if x]
        places = [i for i in range(501) if symbols[i:i + len(wanted)].tolist() == wanted]
        assert found.get(k, []) == places


def test_items_that_repeat_an_id_count_once(spark):
    docs = spark.createDataFrame([(1, "one two three four")], "doc_id long, text string")
    items = spark.createDataFrame([(7, "one two"), (7, "three four"), (8, "two three")], "item_id long, text string")
    assert find_contamination(docs, items, 2).first().n_items == 2
