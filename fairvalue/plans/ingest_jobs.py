"""Ingestion queries: screener pages and stored ticker lists, as (spark, root) jobs."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fairvalue.operators.quotes import latest_profiles
from fairvalue.session import scratch_path
from fairvalue.sources import pages, universe
from fairvalue.sources.tables import read_table


def extract_grid_tickers(spark: SparkSession, root: str) -> DataFrame:
    return pages.extract_grid_tickers(read_table(spark, root, "listing_pages"))


def collect_universe(spark: SparkSession, root: str) -> DataFrame:
    return pages.collect_universe(read_table(spark, root, "listing_pages"))


def filter_universe(spark: SparkSession, root: str) -> DataFrame:
    return pages.filter_universe(read_table(spark, root, "listing_pages"))


def collect_universe_lists(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write one ticker list per universe under ``out``, going on after a stop; returns all lists there."""
    out = out or scratch_path(spark, "ticker-lists")
    write_universe_lists(spark, read_table(spark, root, "listing_pages"), out)
    return read_written_lists(spark, out)


def refresh_universe_lists(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Merge the stored screener crawl into the newest ticker lists and write the result to ``out``.

    Companies keep their ids, so that stored panels stay valid; the lists read stay as they are.
    """
    out = out or scratch_path(spark, "refreshed-lists")
    fresh = pages.collect_universe_lists(read_table(spark, root, "listing_pages"))
    merged = universe.refresh_lists(read_table(spark, root, "universe_lists"), fresh)
    merged.write.parquet(out)
    return spark.read.schema(merged.schema).parquet(out)


def read_universe_lists(spark: SparkSession, root: str) -> DataFrame:
    return universe.read_universe_lists(read_table(spark, root, "universe_lists"))


def list_sector_mismatches(spark: SparkSession, root: str) -> DataFrame:
    lists = universe.read_universe_lists(read_table(spark, root, "universe_lists"))
    return universe.list_sector_mismatches(
        lists, latest_profiles(read_table(spark, root, "company_profiles")))


def _hadoop_fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def committed_lists(spark: SparkSession, out_dir: str) -> set[str]:
    """List files already written completely (their folder carries _SUCCESS)."""
    fs, base = _hadoop_fs(spark, out_dir)
    done = set()
    if not fs.exists(base):
        return done
    for st in fs.listStatus(base):
        name = st.getPath().getName()
        if st.isDirectory() and name.startswith("list_file="):
            if fs.exists(spark.sparkContext._jvm.org.apache.hadoop.fs.Path(
                    st.getPath(), "_SUCCESS")):
                done.add(name[len("list_file="):])
    return done


def write_universe_lists(spark: SparkSession, listing_pages: DataFrame, out_dir: str,
                         country: str = "US") -> list[str]:
    """Write one ticker list per universe under ``out_dir/list_file=<name>``.

    Each list is written to a staging folder and renamed into place only when
    complete, so a failure never leaves a partial list; lists already in
    place are skipped, so a rerun after a stop resumes without repeating
    finished crawls. Ids depend only on the pages, so reruns agree.
    """
    lists = pages.collect_universe_lists(listing_pages, country)
    done = committed_lists(spark, out_dir)
    todo = lists.filter(~F.col("list_file").isin(list(done))) if done else lists
    names = sorted(r[0] for r in todo.select("list_file").distinct().collect())
    fs, base = _hadoop_fs(spark, out_dir)
    jvm = spark.sparkContext._jvm
    written = []
    for name in names:
        staging = f"{out_dir.rstrip('/')}/_staging-{uuid.uuid4().hex[:12]}"
        (todo.filter(F.col("list_file") == name).select("company_id", "ticker")
         .orderBy("company_id").coalesce(1).write.mode("error").option("header", True)
         .csv(staging))
        target = jvm.org.apache.hadoop.fs.Path(base, f"list_file={name}")
        if fs.exists(target):
            continue
        fs.rename(jvm.org.apache.hadoop.fs.Path(staging), target)
        written.append(name)
    return written


def read_written_lists(spark: SparkSession, out_dir: str) -> DataFrame:
    """Read lists written by :func:`write_universe_lists` back as rows."""
    schema = "company_id bigint, ticker string, list_file string"
    df = spark.read.option("header", True).option("pathGlobFilter", "*.csv").schema(schema).csv(out_dir)
    return df.select("list_file", "company_id", "ticker")
