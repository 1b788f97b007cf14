"""Remove sentences and lines that documents repeat, but for their first occurrence.

A unit is a line, cut further where a sentence ends, so that a passage is also
found where its lines run on into other text. Whole lines count whatever their length;
a sentence within a line needs some, as short ones belong to their context. Units are equal if their words are,
with A-Z in lower case and whatever the white space between. Digests are counted over the
whole corpus; only those of repeated units go on to the ranking.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fairvalue.llm.joins import join_groups
from fairvalue.llm.repeats import without
from fairvalue.llm.texts import SPACES, mix, powers, text_chunks, words
from fairvalue.session import freeze
from fairvalue.sources.tables import read_table

IS_WORD = np.ones(256, bool)
IS_WORD[list(SPACES)] = False
#: Characters, without white space, from which a sentence of fewer words counts as well.
LEAST_CHARACTERS = 20


def unit_rows(column, least_words: int):
    """Text number, digest, first and last byte of all whole lines, and of sentences within lines that are long enough."""
    for row, offsets, data in text_chunks(column):
        starts, ends, hashes, first = words(data, offsets, IS_WORD)
        if not len(starts):
            continue
        lines = np.cumsum(data == 10)
        ends_line = np.zeros(len(starts), bool)
        ends_line[:-1] = lines[starts[1:]] > lines[starts[:-1]]
        ends_line[first[1:][first[1:] > 0] - 1] = True
        stop = np.flatnonzero(ends_line | np.isin(data[ends - 1], list(b".!?"))) + 1
        begin = np.concatenate(([0], stop[:-1]))
        characters = np.concatenate(([0], np.cumsum(IS_WORD[data] & ((data & 0xC0) != 0x80))))
        counts = ((ends_line[begin - 1] | (begin == 0)) & ends_line[stop - 1] | (stop - begin >= least_words)
                  | (characters[ends[stop - 1]] - characters[starts[begin]] >= LEAST_CHARACTERS))
        begin, stop = begin[counts], stop[counts]
        up, down = powers(len(hashes) + 1)
        sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(hashes * up[:-1])))
        digest = mix((sums[stop] - sums[begin]) * down[begin] + (stop - begin).astype(np.uint64))
        text = np.searchsorted(offsets, starts[begin], "right") - 1
        yield row + text, digest.view(np.int64), starts[begin] - offsets[text], ends[stop - 1] - offsets[text]


def remove_repeated_units(docs: DataFrame, least_words: int = 5) -> DataFrame:
    """Keep each line, and each sentence of `least_words` words or LEAST_CHARACTERS characters, only where it comes first.

    First means the smallest doc_id, then the smallest place in the text. Returns
    a row per input row: doc_id, n_removed (units), removed (start and end in
    bytes of the original text, and first_doc_id, which keeps the unit) and
    text (what is left; white space around a removed unit stays). Null texts stay null. Rows that
    occur twice count as one and are treated alike.
    """
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for text, *columns in unit_rows(batch.column(2), least_words):
                keys = pa.array(text)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(keys), batch.column(1).take(keys), *map(pa.array, columns)],
                    ["doc_id", "row_key", "digest", "start", "end"])

    key, kind = F.xxhash64("doc_id", "text").alias("row_key"), docs.schema["doc_id"].dataType.simpleString()
    units = docs.select("doc_id", key, "text").mapInArrow(
        rows, f"doc_id {kind}, row_key long, digest long, start long, end long")
    often = units.groupBy("digest").agg(F.count("*").alias("n")).filter("n > 1").select("digest")
    repeated = freeze(join_groups(units, often, ["digest"]))
    place = F.struct("doc_id", "row_key", "start")
    firsts = repeated.groupBy("digest").agg(F.min(place).alias("first"))
    removed = (join_groups(repeated, firsts, ["digest"]).filter(~place.eqNullSafe(F.col("first")))
               .groupBy("row_key").agg(F.array_sort(F.collect_set(
                   F.struct("start", "end", F.col("first.doc_id").alias("first_doc_id")))).alias("removed")))

    @F.pandas_udf("string")
    def cut(texts, found):
        import pandas as pd

        return pd.Series([without(t.encode(), [[s["start"], s["end"]] for s in spans]).decode()
                          for t, spans in zip(texts, found)])

    return (docs.select("doc_id", "text", key).join(removed, "row_key", "left")
            .select("doc_id", F.greatest(F.size("removed"), F.lit(0)).alias("n_removed"), "removed",
                    F.when(F.col("removed").isNull(), F.col("text"))
                    .otherwise(cut(F.coalesce("text", F.lit("")), F.coalesce("removed", F.array()))).alias("text")))


def documents_without_repeated_units(spark: SparkSession, root: str) -> DataFrame:
    """All documents, each sentence or line kept only where it comes first."""
    return remove_repeated_units(read_table(spark, root, "documents"))
