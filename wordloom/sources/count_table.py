"""A word count table updated in place by key.

Each merge writes two tables under a name of its own: ``<path>/counts/<merge>`` holds the
new counts (word, count, first_seen, last_seen) of those hash buckets that its words fall
in, ``<path>/lines/<merge>`` the line_ids that it counted. Then it writes a small table to
``<path>/versions/<number>`` that names every merge so far and the buckets still read from
it. The newest complete version is the state of the table, so counts and counted lines
change in one step: a merge that breaks off leaves the earlier state, and running it again
counts each line once. Only one merge may write to a table at a time. Buckets that no
version in use names any more can be deleted.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.text import tokens as token_array
from ..session import materialize

BUCKETS = 64
COUNT_SCHEMA = "word string, count bigint, first_seen timestamp, last_seen timestamp"
VERSION_SCHEMA = "merge string, buckets array<int>"


def _bucket(word: F.Column) -> F.Column:
    return F.pmod(F.xxhash64(word), F.lit(BUCKETS)).cast("int")


def line_word_counts(lines: DataFrame) -> DataFrame:
    """word, count, first_seen, last_seen over distinct lines (written_at of lines holding it)."""
    toks = lines.select("written_at", F.explode(token_array("text")).alias("word"))
    return toks.groupBy("word").agg(
        F.count(F.lit(1)).alias("count"), F.min("written_at").alias("first_seen"), F.max("written_at").alias("last_seen")
    )


def _versions(spark: SparkSession, path: str, name: str) -> list[str]:
    """Numbers of the versions that have a file ``name``, in ascending order."""
    pattern = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(os.path.join(path, "versions", "*", name))
    found = pattern.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(pattern)
    return sorted({f.getPath().getParent().getName() for f in found or []})


def _merges(spark: SparkSession, path: str) -> dict[str, list[int]]:
    """The merges of the newest complete version, with the buckets read from each (at most ``BUCKETS`` in all)."""
    complete = _versions(spark, path, "_SUCCESS")
    if not complete:
        return {}
    rows = spark.read.schema(VERSION_SCHEMA).parquet(os.path.join(path, "versions", complete[-1])).collect()
    return {r["merge"]: r["buckets"] for r in rows}


def _publish(spark: SparkSession, path: str, merges: dict[str, list[int]]) -> None:
    begun = _versions(spark, path, "*")
    number = int(begun[-1]) + 1 if begun else 0
    rows = spark.createDataFrame(list(merges.items()), VERSION_SCHEMA).coalesce(1)
    rows.write.parquet(os.path.join(path, "versions", f"{number:012d}"))


def _read(spark: SparkSession, path: str, merges: dict[str, list[int]], buckets: set[int]) -> DataFrame:
    folders = [os.path.join(path, "counts", m, f"bucket={b}") for m, own in merges.items() for b in own if b in buckets]
    return spark.read.schema(COUNT_SCHEMA).parquet(*folders) if folders else spark.createDataFrame([], COUNT_SCHEMA)


def read_counts(spark: SparkSession, path: str) -> DataFrame:
    """word, count, first_seen, last_seen; no rows where nothing was merged yet."""
    return _read(spark, path, _merges(spark, path), set(range(BUCKETS)))


def merge_lines(spark: SparkSession, path: str, lines: DataFrame) -> DataFrame:
    """Count the not-yet-counted distinct lines of ``lines`` into the table; returns the table."""
    merges, name = _merges(spark, path), uuid.uuid4().hex
    # Copies repeat the whole row: any one of them will do.
    fresh = lines.select("line_id", "text", "written_at").dropDuplicates(["line_id"])
    if merges:
        counted = spark.read.schema("line_id bigint").parquet(*(os.path.join(path, "lines", m) for m in merges))
        fresh = fresh.join(counted, "line_id", "left_anti")
    fresh = materialize(fresh)
    delta = materialize(line_word_counts(fresh))
    touched = {r[0] for r in delta.select(_bucket(F.col("word"))).distinct().collect()}
    merged = _read(spark, path, merges, touched).unionByName(delta).groupBy("word").agg(
        F.sum("count").cast("long").alias("count"), F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"),
    )
    merged.withColumn("bucket", _bucket(F.col("word"))).write.partitionBy("bucket").parquet(os.path.join(path, "counts", name))
    fresh.select("line_id").write.parquet(os.path.join(path, "lines", name))
    kept = {m: [b for b in own if b not in touched] for m, own in merges.items()}
    _publish(spark, path, kept | {name: sorted(touched)})
    return read_counts(spark, path)
