"""Identify the language of texts with character language models.

One interpolated Kneser-Ney model of order 4 is trained for each language, on the
counts of all labelled texts. Letters fall into 63 classes by a fixed rule and
everything else is a gap, so a model has at most 2**24 four-letter sequences,
whatever the size of the corpus. Models are sorted arrays, looked up by binary
search. A text gets the language with the lowest cross-entropy per letter, and is
rejected if even that is far above what texts of this language usually have.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fairvalue.llm.texts import text_chunks
from fairvalue.sources.tables import read_table

ORDER, BITS = 4, 6


@cache
def letter_classes() -> np.ndarray:
    """The class of every code point: 0 for a gap, 1 to 26 for a to z, 27 to 63 for other letters."""
    out = np.zeros(0x110000, np.uint8)
    for code in range(len(out)):
        if chr(code).isalpha():
            low = ord(chr(code).lower()[0])
            out[code] = low - 96 if 97 <= low <= 122 else 27 + low % 37
    return out


def letter_sequences(column) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    """For runs of texts: first row, number of the text and code of each place, letters of each text.

    A place is a letter, or a gap of any length after one; its code holds its
    class and those of the three places before.
    """
    classes = letter_classes()
    for row, offsets, data in text_chunks(column):
        points = np.frombuffer(data.tobytes().decode().encode("utf-32-le"), np.uint32)
        begins = np.concatenate(([0], np.cumsum((data & 0xC0) != 0x80)))[offsets]
        found = classes[points].astype(np.int32)
        text = np.repeat(np.arange(len(offsets) - 1), np.diff(begins))
        keep = found > 0
        keep[1:] |= found[:-1] > 0
        found, text = found[keep], text[keep]
        gaps = ORDER - 1
        padded = np.zeros(len(found) + gaps * len(offsets), np.int32)
        places = np.arange(len(found)) + gaps * (text + 1)
        padded[places] = found
        codes = np.zeros(len(found), np.int32)
        for back in range(ORDER):
            codes |= padded[places - back] << (BITS * back)
        yield row, text, codes, np.bincount(text[found > 0], minlength=len(offsets) - 1)


class CharacterModel:
    """Interpolated Kneser-Ney probabilities from the counts of four-letter sequences."""

    def __init__(self, codes: np.ndarray, counts: np.ndarray):
        order = np.argsort(codes)
        codes, counts = codes[order], counts[order].astype(float)
        self.levels = []
        for size in range(ORDER, 0, -1):
            once, twice = (counts == 1).sum(), (counts == 2).sum()
            discount = once / (once + 2 * twice) if once and twice else 0.5
            contexts, first = np.unique(codes >> BITS, return_index=True)
            totals = np.add.reduceat(counts, first)
            kinds = np.diff(np.append(first, len(codes)))
            self.levels.append((codes, np.maximum(counts - discount, 0), contexts, totals, discount * kinds))
            # The next lower order counts in how many contexts a sequence occurs.
            codes, counts = np.unique(codes & ((1 << BITS * (size - 1)) - 1), return_counts=True)
            counts = counts.astype(float)

    def log_probabilities(self, codes: np.ndarray) -> np.ndarray:
        """Of the last place of each code, given the three before."""
        result = np.full(len(codes), 1 / (1 << BITS))
        for size, (known, left, contexts, totals, freed) in zip(range(1, ORDER + 1), reversed(self.levels)):
            part = codes & ((1 << BITS * size) - 1)
            at = np.minimum(np.searchsorted(known, part), len(known) - 1)
            own = np.where(known[at] == part, left[at], 0)
            context = np.minimum(np.searchsorted(contexts, part >> BITS), len(contexts) - 1)
            result = np.where(contexts[context] == part >> BITS, (own + freed[context] * result) / totals[context], result)
        return np.log(result)


def count_sequences(labelled: DataFrame) -> DataFrame:
    """lang, code, n of all texts; counted in each task first."""
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            labels = batch.column(0).dictionary_encode()
            names, number = labels.dictionary, labels.indices.to_numpy()
            totals = np.zeros(0, np.int64), np.zeros(0, np.int64)
            for row, text, codes, _ in letter_sequences(batch.column(1)):
                keys, counts = np.unique(number[row + text].astype(np.int64) << BITS * ORDER | codes, return_counts=True)
                both = np.concatenate((totals[0], keys))
                keys, place = np.unique(both, return_inverse=True)
                totals = keys, np.bincount(place, np.concatenate((totals[1], counts)), len(keys)).astype(np.int64)
            yield pa.RecordBatch.from_arrays(
                [names.take(pa.array(totals[0] >> BITS * ORDER)), pa.array(totals[0] & ((1 << BITS * ORDER) - 1)),
                 pa.array(totals[1])], ["lang", "code", "n"])

    return (labelled.filter("lang is not null and text is not null").select("lang", "text")
            .mapInArrow(rows, "lang string, code long, n long").groupBy("lang", "code").agg(F.sum("n").alias("n")))


class LanguageModels:
    def __init__(self, counts: pa.Table):
        langs = np.array(counts.column("lang").to_pylist(), object)
        codes, n = counts.column("code").to_numpy(), counts.column("n").to_numpy()
        self.names = sorted(set(langs))
        self.models = [CharacterModel(codes[langs == name], n[langs == name]) for name in self.names]
        self.limits = np.full(len(self.names), BITS * np.log(2))  # pure chance

    def score(self, column) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """For runs of texts: first row, cross-entropies by text and language, letters of each text."""
        slots = np.zeros(1 << BITS * ORDER, np.int32)
        for row, text, codes, letters in letter_sequences(column):
            slots[codes] = 1
            known = np.flatnonzero(slots)
            slots[known] = np.arange(len(known))
            places, size = slots[codes], np.maximum(np.bincount(text, minlength=len(letters)), 1)
            yield row, np.stack([np.bincount(text, -model.log_probabilities(known)[places], len(letters)) / size
                                 for model in self.models], axis=1), letters
            slots[known] = 0

    def calibrate(self, usual: dict[str, tuple[float, float]]) -> None:
        """Reject what lies far above the usual range of a language, given its median and 99th percentile.

        The limit is never less than halfway from the median to pure chance, which
        allows for short texts and for languages with few labelled texts.
        """
        for k, name in enumerate(self.names):
            if name in usual:
                median, high = usual[name]
                self.limits[k] = max(median + 3 * (high - median), (median + BITS * np.log(2)) / 2)


def usual_entropies(labelled: DataFrame, models: LanguageModels) -> dict[str, tuple[float, float]]:
    """Median and 99th percentile, over all labelled texts of each language, of the cross-entropy under its own model."""
    shared = labelled.sparkSession.sparkContext.broadcast(models)

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = {name: k for k, name in enumerate(shared.value.names)}
        for batch in batches:
            own = np.array([number.get(x, -1) for x in batch.column(0).to_pylist()])
            for row, entropies, letters in shared.value.score(batch.column(1)):
                some = np.flatnonzero((letters > 0) & (own[row:row + len(letters)] >= 0))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(row + some)), pa.array(entropies[some, own[row + some]])], ["lang", "entropy"])

    found = (labelled.filter("lang is not null and text is not null").select("lang", "text")
             .mapInArrow(rows, "lang string, entropy double").groupBy("lang")
             .agg(F.percentile_approx("entropy", [0.5, 0.99]).alias("usual")))
    return {r.lang: tuple(r.usual) for r in found.collect()}


def train(labelled: DataFrame) -> LanguageModels:
    """Models from the columns text and lang; rows without either are left out."""
    models = LanguageModels(count_sequences(labelled).toArrow())
    if models.names:
        models.calibrate(usual_entropies(labelled, models))
    return models


def identify(docs: DataFrame, models: LanguageModels) -> DataFrame:
    """All columns of docs with language (lang_pred, score, cross_entropy, accepted).

    Only the column text is used. score, from 0 to 1, is the share of the chosen
    language among all, by likelihood of 20 letters. Texts that are null or
    have no letter get `und`, score 0, and are not accepted; so do all texts if
    no language was learned.
    """
    shared = docs.sparkSession.sparkContext.broadcast(models)

    @F.arrow_udf("lang_pred string, score double, cross_entropy double, accepted boolean")
    def language(texts: pa.Array) -> pa.Array:
        models, size = shared.value, len(texts)
        names, score = np.full(size, "und", object), np.zeros(size)
        cross_entropy, accepted = np.full(size, np.nan), np.zeros(size, bool)
        for row, entropies, letters in models.score(texts) if models.names else ():
            some = np.flatnonzero(letters)
            entropies, rows = entropies[some], row + some
            best, least = entropies.argmin(1), entropies.min(1)
            names[rows], cross_entropy[rows] = np.array(models.names, object)[best], least
            score[rows] = 1 / np.exp(20 * (least[:, None] - entropies)).sum(1)
            accepted[rows] = least <= models.limits[best]
        return pa.StructArray.from_arrays([pa.array(names, pa.string()), pa.array(score), pa.array(cross_entropy), pa.array(accepted)],
                                          ["lang_pred", "score", "cross_entropy", "accepted"])

    return docs.withColumn("language", language("text"))


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Languages of all documents, learned from four fifths of them."""
    docs = read_table(spark, root, "documents").withColumn(
        "held_out", F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(True)))
    return identify(docs, train(docs.filter("not held_out"))).select(
        "doc_id", "held_out", "language.lang_pred", "language.score")
