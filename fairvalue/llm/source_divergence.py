"""Audit how the sources of each language differ in their words.

Tasks count the terms of their documents with Arrow's own kernels and send on one row
for each language, source and term. The merged counts lie in columns, one row for each
term of a language with the counts of all its sources. Terms are dealt over shards, so
large that a shard's table of terms and sources stays small; each shard adds up what its terms
contribute to the distance between any two sources. Where a language has very many
sources, a task takes a block of them and compares it with all.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fairvalue.session import store
from fairvalue.sources.tables import read_table

BETWEEN_TERMS = r"[\x00-@\[-`{-\x7F]+"
SCALE = 1_000_000_000
SMOOTHING = 5
#: Terms times sources that one task compares, and sources it compares with all others.
SHARD_CELLS = 1 << 20
SOURCE_BLOCK = 256
#: Bytes of text split at once, and counted terms that a task holds before it sends them on.
SLICE_BYTES = 4 << 20
HELD_TERMS = 1 << 20

COUNTS = ["lang", "source", "term"]

SOURCE_DIVERGENCE_SQL = """
WITH words AS (
  SELECT doc_id, coalesce(lang, '') AS lang, coalesce(source, '') AS source,
    unnest(regexp_extract_all(translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
                              '[^\\x00-\\x40\\x5B-\\x60\\x7B-\\x7F]+')) AS term
  FROM (SELECT row_number() OVER () AS doc_id, lang, source, text FROM documents)),
kept AS (SELECT lang, term FROM words GROUP BY ALL HAVING count(DISTINCT doc_id) >= 30),
sizes AS (SELECT lang, count(*) AS v FROM kept GROUP BY ALL),
groups AS (SELECT DISTINCT coalesce(lang, '') AS lang, coalesce(source, '') AS source FROM documents),
counts AS (SELECT lang, source, term, count(*) AS n FROM words JOIN kept USING (lang, term) GROUP BY ALL),
cells AS (
  SELECT g.lang, g.source, k.term, coalesce(c.n, 0)::HUGEINT AS n
  FROM groups g JOIN kept k USING (lang) LEFT JOIN counts c USING (lang, source, term)),
shares AS (
  SELECT lang, source, term, n,
    1 + 1000000000 * (n + 5) // (sum(n) OVER (PARTITION BY lang, source) + 5 * v)::HUGEINT AS p
  FROM cells JOIN sizes USING (lang)),
lang_shares AS (
  SELECT lang, term, 1 + 1000000000 * (n + 5) // (sum(n) OVER (PARTITION BY lang) + 5 * v)::HUGEINT AS q
  FROM (SELECT lang, term, sum(n)::HUGEINT AS n FROM cells GROUP BY ALL) JOIN sizes USING (lang)),
found AS (
  SELECT a.lang, a.source, 'pair' AS part, b.source AS item, coalesce(sum(abs(x.p - y.p)), 0) AS value
  FROM groups a JOIN groups b ON a.lang = b.lang AND a.source <> b.source
  LEFT JOIN shares x ON x.lang = a.lang AND x.source = a.source
  LEFT JOIN shares y ON y.lang = b.lang AND y.source = b.source AND y.term = x.term
  GROUP BY ALL
  UNION ALL
  SELECT lang, source, 'term', term, p - q FROM shares JOIN lang_shares USING (lang, term) WHERE n > 0 AND p > q),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY lang, source, part ORDER BY value DESC, item) AS rank FROM found)
SELECT lang, source, part, item, value::BIGINT AS value, rank::INT AS rank FROM ranked WHERE part = 'pair' OR rank <= 50
"""


def _slices(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Rows in runs of about SLICE_BYTES of text."""
    ends = np.cumsum(pc.binary_length(batch.column(2)).to_numpy(zero_copy_only=False).astype(np.int64))
    first = 0
    while first < len(ends):
        before = ends[first - 1] if first else 0
        last = max(first + 1, int(np.searchsorted(ends, before + SLICE_BYTES, "right")))
        yield batch.slice(first, last - first)
        first = last


def term_counts(batch: pa.RecordBatch) -> pa.Table:
    """Occurrences n and documents docs of each lang, source and term; term '' marks each lang and source.

    Terms are runs of letters and of characters beyond ASCII, with A-Z in lower case.
    """
    lists = pc.split_pattern_regex(pc.ascii_lower(batch.column(2)), BETWEEN_TERMS)
    terms = pc.list_flatten(lists).dictionary_encode()
    words = pa.table({"row": pc.list_parent_indices(lists), "code": terms.indices})
    words = words.filter(pc.not_equal(terms.dictionary, "").take(terms.indices))
    by_row = words.group_by(["row", "code"], use_threads=False).aggregate([([], "count_all")])
    rows = by_row.column("row")
    counted = pa.table({"lang": batch.column(0).take(rows), "source": batch.column(1).take(rows), "code": by_row.column("code"),
                        "n": by_row.column("count_all")})
    counted = counted.group_by(["lang", "source", "code"], use_threads=False).aggregate([("n", "sum"), ("n", "count")])
    found = [counted.column("lang"), counted.column("source"), terms.dictionary.take(counted.column("code")),
             counted.column("n_sum"), counted.column("n_count")]
    groups = pa.table({"lang": batch.column(0), "source": batch.column(1)}).group_by(["lang", "source"], use_threads=False).aggregate([])
    none = pa.array(np.zeros(len(groups), np.int64))
    marks = [groups.column("lang"), groups.column("source"), pa.array([""] * len(groups), pa.string()), none, none]
    names = [*COUNTS, "n", "docs"]
    return pa.concat_tables([pa.table(found, names), pa.table(marks, names)])


def _partial_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    held: list[pa.Table] = []
    size = 0
    for batch in batches:
        for part in _slices(batch):
            held.append(term_counts(part))
            size += len(held[-1])
            if size > HELD_TERMS:
                held = [_merge(held)]
                size = len(held[0])
                if size > HELD_TERMS // 2:
                    yield from held[0].to_batches()
                    held, size = [], 0
    if held:
        yield from _merge(held).to_batches()


def _merge(tables: list[pa.Table]) -> pa.Table:
    merged = pa.concat_tables(tables).group_by(COUNTS, use_threads=False).aggregate([("n", "sum"), ("docs", "sum")])
    return merged.select([*COUNTS, "n_sum", "docs_sum"]).rename_columns([*COUNTS, "n", "docs"])


def scaled_shares(counts: np.ndarray, totals: np.ndarray) -> np.ndarray:
    """1 + floor(SCALE * counts / totals), exact where the product would not fit 64 bits."""
    rest, out = counts, np.zeros_like(counts)
    for _ in range(3):
        rest = rest * 1000
        out = out * 1000 + rest // totals
        rest = rest % totals
    return out + 1


def _compare(terms: pa.Table, sources: pa.Table, most_terms: int) -> pa.Table:
    """What the terms of one shard add to the distances of the block's sources."""
    names = sources.column("source").combine_chunks()
    lists = terms.column("counts").combine_chunks()
    counts = np.zeros((len(names), len(terms)), np.int64)
    if len(terms):
        entries = pc.list_flatten(lists)
        counts[pc.index_in(entries.field("source"), names).to_numpy(), pc.list_parent_indices(lists).to_numpy()] = (
            entries.field("n").to_numpy())
    totals, kept = sources.column("n").to_numpy(), sources.column("terms").to_numpy()
    smoothed = np.maximum(1, totals + SMOOTHING * kept)
    shares = scaled_shares(counts + SMOOTHING, smoothed[:, None])
    lang_shares = scaled_shares(counts.sum(axis=0) + SMOOTHING, np.maximum(1, totals.sum() + SMOOTHING * kept[0]))
    out = []
    for one in np.flatnonzero(sources.column("compared").to_numpy(zero_copy_only=False)):
        others = np.flatnonzero(np.arange(len(names)) != one)
        out.append((one, "pair", names.take(pa.array(others)), np.abs(shares - shares[one]).sum(axis=1)[others]))
        excess = np.where(counts[one] > 0, shares[one] - lang_shares, 0)
        least = max(1, np.partition(excess, -most_terms)[-most_terms]) if len(excess) > most_terms else 1
        first = np.flatnonzero(excess >= least)
        out.append((one, "term", terms.column("term").combine_chunks().take(pa.array(first)), excess[first]))
    lang = sources.column("lang")[0].as_py()
    parts = [pa.table({"lang": pa.array([lang] * len(items), pa.string()), "source": names.take(pa.array([one] * len(items), pa.int64())),
                       "part": pa.array([part] * len(items), pa.string()), "item": items, "value": pa.array(values, pa.int64())})
             for one, part, items, values in out]
    empty = pa.schema([(c, pa.string()) for c in ("lang", "source", "part", "item")] + [("value", pa.int64())]).empty_table()
    return pa.concat_tables([empty, *parts])


def source_divergence(docs: DataFrame, least_docs: int = 30, most_terms: int = 50, shard_cells: int = SHARD_CELLS,
                      source_block: int = SOURCE_BLOCK) -> DataFrame:
    """Distances between the sources of each language, and the terms that mark each source.

    docs: lang, source, text; null counts as empty, other columns are ignored, and rows
    that occur twice count twice. A language keeps the terms of at least `least_docs` of its
    documents. A term's share in a source is smoothed by five occurrences and scaled to 10**9.
    Rows of part `pair` give the summed difference of all shares to each other source
    (item); those of part `term` the `most_terms` terms (item) most over-represented
    against the whole language. Returns lang, source, part, item, value, rank (from 1, ties by item).
    An empty table gives no rows, a language without kept terms distances of 0.
    """
    texts = docs.select(*(F.coalesce(c, F.lit("")).alias(c) for c in ("lang", "source", "text")))
    merged = store(texts.mapInArrow(_partial_counts, "lang string, source string, term string, n long, docs long")
                   .groupBy(*COUNTS).agg(F.sum("n").alias("n"), F.sum("docs").alias("docs")))
    kept = store(merged.filter("term != ''").groupBy("lang", "term").agg(
        F.sum("docs").alias("docs"), F.collect_list(F.struct("source", "n")).alias("counts"))
        .filter(F.col("docs") >= least_docs).select("lang", "term", "counts"))
    totals = (kept.select("lang", F.explode("counts").alias("entry")).groupBy("lang", "entry.source")
              .agg(F.sum("entry.n").alias("n")))
    sources = (merged.filter("term = ''").select("lang", "source").join(totals, ["lang", "source"], "left")
               .select("lang", "source", F.coalesce("n", F.lit(0)).alias("n")))
    langs = (sources.groupBy("lang").agg(F.count("*").alias("sources"))
             .join(kept.groupBy("lang").agg(F.count("*").alias("terms")), "lang", "left")
             .select("lang", F.coalesce("terms", F.lit(0)).alias("terms"),
                     F.ceil((F.coalesce("terms", F.lit(0)) * F.col("sources") + 1) / shard_cells).alias("shards"),
                     F.ceil(F.col("sources") / source_block).alias("blocks")))

    def part(key, parts):
        return F.pmod(F.xxhash64(key), F.col(parts))

    def each(parts):
        return F.explode(F.sequence(F.lit(0).cast("long"), F.col(parts) - 1))

    dealt_terms = (kept.join(langs, "lang").select("lang", part("term", "shards").alias("shard"), each("blocks").alias("block"),
                                                   "term", "counts"))
    dealt_sources = (sources.join(langs, "lang").withColumn("shard", each("shards")).withColumn("block", each("blocks"))
                     .select("lang", "shard", "block", "source", "n", "terms",
                             (part("source", "blocks") == F.col("block")).alias("compared")))
    keys = ["lang", "shard", "block"]
    found = dealt_terms.groupBy(*keys).cogroup(dealt_sources.groupBy(*keys)).applyInArrow(
        lambda terms, group: _compare(terms, group, most_terms), "lang string, source string, part string, item string, value long")
    order = Window.partitionBy("lang", "source", "part").orderBy(F.col("value").desc(), "item")
    return (found.groupBy("lang", "source", "part", "item").agg(F.sum("value").alias("value"))
            .withColumn("rank", F.row_number().over(order)).filter((F.col("part") == "pair") | (F.col("rank") <= most_terms)))


def document_sources(spark: SparkSession, root: str) -> DataFrame:
    """How the sources of all documents differ, by language."""
    return source_divergence(read_table(spark, root, "documents"))
