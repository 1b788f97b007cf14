import os
import random
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from fairvalue.llm.packing import fullest, pack, plan_sequences, token_pieces

FOLDER = os.environ["TOKENIZER_DIR"]
TEXTS = [None, "", " ", "a", "It's  we'll\n\n\tgo \r\n", "été\xa0 ß　x 	y \x1c z \x85 !", "<|endoftext|> end<|endoftext|>",
         "日本語 テキスト  12345 ...", "word " * 7000, "x" * 3000, " " * 5000 + "z"]


def test_pieces_hold_the_ids_of_the_reference_tokenizer(spark):
    docs = spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string")
    got = {}
    for row in token_pieces(docs, f"{FOLDER}/byte_bpe_50k.tiktoken", with_ids=True).orderBy("piece").collect():
        ids = np.frombuffer(row.ids, "<u4")
        assert (len(ids), zlib.crc32(row.ids)) == (row.length, row.ids_crc32)
        assert row.start == sum(map(len, got.setdefault(row.doc_id, [])))
        got[row.doc_id].append(ids.tolist())
    tokenizer = Tokenizer.from_file(f"{FOLDER}/byte_bpe_50k.json")
    for key, text in enumerate(TEXTS):
        assert sum(got[key], []) == tokenizer.encode(text or "", add_special_tokens=False).ids + [0]
        assert all(len(x) == 2048 for x in got[key][1:]) and len(got[key][0]) <= 2048


@pytest.mark.parametrize("seed", range(5))
def test_fullest_combination_matches_a_subset_sum_over_all_choices(seed):
    rng = random.Random(seed)
    counts = {rng.randrange(5, 60): rng.randrange(1, 4) for _ in range(6)}
    sums = {0}
    for length, count in counts.items():
        sums = {s + k * length for s in sums for k in range(count + 1)}
    chosen = fullest(counts, 150)
    assert all(n <= counts[k] for k, n in chosen.items())
    assert sum(k * n for k, n in chosen.items()) == max(s for s in sums if s <= 150)


def test_every_piece_gets_a_place_without_gaps(spark):
    rng = random.Random(3)
    lengths = [rng.choice([2048, 1, 7, 300, rng.randrange(1, 2049)]) for _ in range(3000)]
    pieces = spark.createDataFrame([(i // 2, i % 2, n, "x") for i, n in enumerate(lengths)],
                                   "doc_id long, piece int, length long, _row string")
    rows = pack(pieces.drop("_row")).collect()
    sequences = {}
    for row in rows:
        sequences.setdefault(row.sequence_id, []).append((row.offset, row.length))
    assert len(rows) == len(lengths)
    for places in sequences.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= 2048
    assert len(sequences) <= 1.02 * sum(lengths) / 2048 + 1
    assert sum(n for n, _ in plan_sequences({5: 3, 2048: 2}, 2048)) == 3


def test_packing_an_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert pack(token_pieces(docs, f"{FOLDER}/byte_bpe_50k.tiktoken")).count() == 0
