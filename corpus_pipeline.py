"""Turn raw documents into packed training sequences.

STAGES lists the steps in order. Each takes the session, the documents the step
before has kept, and the folder of the tables; all but the last return the
columns of documents. `run` stores the result of every step as Parquet on shared
storage, so that a lost executor or a rerun costs one step at most.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fairvalue.llm import decontaminate, jaccard_join, language, packing, repeats
from fairvalue.session import scratch_path
from fairvalue.sources.tables import read_table

#: Shortest repeated string, in bytes, that is cut out: below the length of 50 words.
REPEAT_BYTES = 200


def keep_known_languages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents without letters and those too unlike all languages of the labelled ones.

    Without labelled documents no language is known, and all documents stay.
    """
    models = language.train(docs)
    if not models.names:
        return docs
    rows = docs.select("text", F.struct(*docs.columns).alias("row"))
    return language.identify(rows, models).filter("language.accepted").select("row.*")


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep the document with the smallest id of each group that shares 80 % of its five-word sequences.

    Ids may repeat with other texts or be null; null comes last. A link at exactly 80 % is missed with
    a chance of one in ten million.
    """
    key = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", F.xxhash64("doc_id", "text").alias("row_key"))
    rows = docs.select(key.alias("key"), "text", F.struct(*docs.columns).alias("row"))
    groups = jaccard_join.jaccard_groups(rows, id_column="key")
    firsts = groups.filter("key = component_id").select(F.col("key.row_key").alias("row_key")).distinct()
    return (rows.select(F.col("key.row_key").alias("row_key"), "row").join(firsts, "row_key", "left_semi")
            .dropDuplicates(["row_key"]).select("row.*"))


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Cut long strings that occur more than once out of the texts."""
    return repeats.remove_repeats(docs, REPEAT_BYTES)


def cut_benchmark_passages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Cut passages of the benchmark items out of the texts."""
    return decontaminate.remove_contamination(docs, read_table(spark, root, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Tokenise the texts and give every piece a place in a sequence of 2048 tokens."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    return packing.pack(packing.token_pieces(docs, path, with_ids=True))


STAGES = [
    ("language identification", keep_known_languages),
    ("near duplicates", keep_one_of_near_duplicates),
    ("repeated passages", cut_repeated_passages),
    ("benchmark passages", cut_benchmark_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the table of documents; returns the packed pieces."""
    docs = read_table(spark, root, "documents")
    for name, stage in STAGES:
        path = scratch_path(spark, name.replace(" ", "-"))
        stage(spark, docs, root).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
