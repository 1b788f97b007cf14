import hashlib
import random
from collections import Counter

import numpy as np
import pytest

from fairvalue.llm import repeats
from fairvalue.llm.texts import prefix_sums


def brute_force(rows, length):
    data = [(text or "").encode() for _, text in rows]
    strings = Counter(t[i:i + length] for t in data for i in range(len(t) - length + 1))
    out = []
    for (key, _), text in zip(rows, data):
        gone = [False] * len(text)
        for i in range(len(text) - length + 1):
            if strings[text[i:i + length]] > 1:
                gone[i:i + length] = [True] * length
        spans = sum(g and not (i and gone[i - 1]) for i, g in enumerate(gone))
        kept = bytes(b for b, g in zip(text, gone) if not g)
        out.append((key, len(text), sum(gone), spans, hashlib.sha256(kept).hexdigest(), kept.decode(errors="ignore")))
    return sorted(out)


def made_up_rows(seed):
    rng = random.Random(seed)
    text = lambda n: "".join(rng.choice("abcdé ") for _ in range(n))
    passages = [text(n) for n in (30, 39, 41, 60, 150)]
    rows = [None, "", "short", "x" * 200, "ab" * 90, "ab" * 90 + "c"]
    for _ in range(60):
        parts = [text(rng.randrange(80)), rng.choice(passages), text(rng.randrange(40)), rng.choice(passages)]
        rows.append("".join(parts))
        if rng.random() < 0.5:
            at = rng.randrange(len(rows[-1]))
            rows.append(rows[-1][:at] + rng.choice(["", "#"]) + rows[-1][at + 1:])
    return list(enumerate(rows))


@pytest.mark.parametrize("portion, place_bits, contexts", [(4 << 20, 23, 10_000), (2000, 9, 10_000), (2000, 10, 4), (2000, 11, 1)])
def test_removed_bytes_equal_those_of_a_plain_search(spark, monkeypatch, portion, place_bits, contexts):
    monkeypatch.setattr(repeats, "PORTION_BYTES", portion)
    monkeypatch.setattr(repeats, "TASK_CONTEXTS", contexts)
    monkeypatch.setattr(repeats, "PLACE_BITS", place_bits)
    rows = made_up_rows(place_bits)
    docs = spark.createDataFrame([(a, b, "x") for a, b in rows], "doc_id long, text string, spans string")
    assert sorted(map(tuple, repeats.report_repeats(docs, 40).collect())) == brute_force(rows, 40)


def test_texts_lose_their_repeats_and_keep_other_columns(spark):
    passage = "é" * 5 + "".join(map(chr, range(65, 90)))
    docs = spark.createDataFrame([(1, "one " + passage, 40, "a"), (2, passage + " two", 40, None), (3, None, None, "c"),
                                  (4, "four", 4, "d")], "doc_id long, text string, n_chars int, row_key string")
    assert sorted(map(tuple, repeats.remove_repeats(docs, 30).collect())) == [
        (1, "one ", 4, "a"), (2, " two", 4, None), (3, None, None, "c"), (4, "four", 4, "d")]
    assert repeats.remove_repeats(docs.limit(0), 30).count() == 0


@pytest.mark.parametrize("text, found", [(b"abcdefgh" * 2, [0, 8]), (bytes(range(40)), [])])
def test_suffixes_without_a_rival_drop_out_early(text, found):
    sums = prefix_sums(np.frombuffer(text, np.uint8))
    starts = np.arange(len(text) - 7)
    assert sorted(repeats.repeated_suffixes(sums, starts, 8, 2).tolist()) == found
