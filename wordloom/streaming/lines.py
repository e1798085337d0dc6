"""Structured Streaming jobs over arriving corpus lines.

Lines arrive as Parquet files in a landing folder, read in arrival order. Every job
drops redelivered lines with a stateful ``dropDuplicates('line_id')`` (the state store
remembers every line_id, so a copy is ignored however late it comes), keeps its
progress in a checkpoint folder, and writes each micro-batch idempotently: output
partitions are keyed by the batch id and replaced when a batch is re-run after a
failure, so a restarted stream neither loses nor double-counts lines.

Each ``run_*`` function processes everything available and stops
(``trigger(availableNow=True)``); a long-running service would use a processing-time
trigger with the same plan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.text import tokens as token_array
from ..sources.checkpoints import fs_exists

LINE_SCHEMA = T.StructType(
    [
        T.StructField("line_id", T.LongType()),
        T.StructField("corpus", T.StringType()),
        T.StructField("doc_key", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("text", T.StringType()),
        T.StructField("lang", T.StringType()),
        T.StructField("written_at", T.TimestampType()),
        T.StructField("ingested_at", T.TimestampType()),
    ]
)
LATE_AFTER_SECONDS = 24 * 3600


def utc_day(ts: F.Column) -> F.Column:
    """The UTC calendar day of an instant, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / 86400).cast("int"))


def utc_hour(ts: F.Column) -> F.Column:
    """The start of the UTC hour holding an instant."""
    return F.timestamp_seconds(F.floor(F.unix_seconds(ts) / 3600) * 3600)


STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
MEMORY_STORE = "org.apache.spark.sql.execution.streaming.state.HDFSBackedStateStoreProvider"


def read_line_stream(spark: SparkSession, landing_dir: str, files_per_trigger: int = 1) -> DataFrame:
    """A stream of delivered lines from Parquet files in ``landing_dir``, oldest files first.

    Unless the session names another state store, seen lines are remembered in RocksDB, on
    the executors' disks and in the checkpoint folder, as they do not fit in memory forever.
    """
    if spark.conf.get(STATE_STORE, MEMORY_STORE) == MEMORY_STORE:
        spark.conf.set(STATE_STORE, MEMORY_STORE.replace("HDFSBacked", "RocksDB"))
    return (
        spark.readStream.schema(LINE_SCHEMA)
        .option("maxFilesPerTrigger", files_per_trigger)
        .parquet(landing_dir)
    )


def distinct_lines(stream: DataFrame) -> DataFrame:
    """Each line_id once: the first delivery is kept, later copies are dropped."""
    return stream.dropDuplicates(["line_id"])


def _run(writer, checkpoint: str) -> None:
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(f"stream failed: {query.exception()}")


def _batch_writer(path: str):
    """foreachBatch handler appending a batch's rows under batch_id, replacing a re-run batch."""

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("batch_id", F.lit(batch_id).cast("long")).write.mode("overwrite").option(
            "partitionOverwriteMode", "dynamic"
        ).partitionBy("batch_id").parquet(path)

    return write


# Running word counts.

def start_word_counts(stream: DataFrame, out_dir: str) -> None:
    """Count tokens of distinct lines; every batch appends the counts it changed."""
    toks = distinct_lines(stream).select(F.explode(token_array("text")).alias("word"))
    counts = toks.groupBy("word").agg(F.count(F.lit(1)).alias("count"))
    writer = counts.writeStream.outputMode("update").foreachBatch(_batch_writer(os.path.join(out_dir, "updates")))
    _run(writer, os.path.join(out_dir, "_checkpoint"))


def word_counts(spark: SparkSession, out_dir: str) -> DataFrame:
    """word, count: the latest running count of every word."""
    path = os.path.join(out_dir, "updates")
    if not fs_exists(spark, path):
        return spark.createDataFrame([], "word string, count bigint")
    upd = spark.read.parquet(path)
    return upd.groupBy("word").agg(F.max_by("count", "batch_id").cast("long").alias("count"))


def run_word_counts(spark: SparkSession, landing_dir: str, out_dir: str) -> DataFrame:
    start_word_counts(read_line_stream(spark, landing_dir), out_dir)
    return word_counts(spark, out_dir)


# Tokens, exactly once per line.

def start_tokenize(stream: DataFrame, out_dir: str, lower: bool = True) -> None:
    """Append every token of every distinct line to a Parquet token table (exactly-once file sink)."""
    toks = distinct_lines(stream).select(
        "line_id", "doc_key", "line_no", F.posexplode(token_array("text", lower)).alias("pos", "word")
    ).select("line_id", "doc_key", "line_no", F.col("pos").cast("int"), "word")
    writer = toks.writeStream.format("parquet").outputMode("append").option("path", os.path.join(out_dir, "tokens"))
    _run(writer, os.path.join(out_dir, "_checkpoint"))


def run_tokenize(spark: SparkSession, landing_dir: str, out_dir: str, lower: bool = True) -> DataFrame:
    start_tokenize(read_line_stream(spark, landing_dir), out_dir, lower)
    return spark.read.parquet(os.path.join(out_dir, "tokens"))


# First arrivals of words.

def start_first_arrivals(stream: DataFrame, out_dir: str) -> None:
    """Keep the earliest ingested_at of every word; each batch appends the words it lowered."""
    toks = distinct_lines(stream).select("ingested_at", F.explode(token_array("text")).alias("word"))
    first = toks.groupBy("word").agg(F.min("ingested_at").alias("first_at"))
    writer = first.writeStream.outputMode("update").foreachBatch(_batch_writer(os.path.join(out_dir, "updates")))
    _run(writer, os.path.join(out_dir, "_checkpoint"))


def new_words_per_day(spark: SparkSession, out_dir: str) -> DataFrame:
    """day, new_words: words whose first arrival fell on each UTC day."""
    path = os.path.join(out_dir, "updates")
    if not fs_exists(spark, path):
        return spark.createDataFrame([], "day date, new_words bigint")
    first = spark.read.parquet(path).groupBy("word").agg(F.min("first_at").alias("first_at"))
    return first.groupBy(utc_day(F.col("first_at")).alias("day")).agg(F.count(F.lit(1)).cast("long").alias("new_words"))


def run_new_words_per_day(spark: SparkSession, landing_dir: str, out_dir: str) -> DataFrame:
    start_first_arrivals(read_line_stream(spark, landing_dir), out_dir)
    return new_words_per_day(spark, out_dir)


# Hourly token volume with late lines dropped.

def _prior_max(batch: DataFrame, carried) -> DataFrame:
    """Add ``prior_max``: the largest written_at of rows that arrived earlier.

    Arrival order is (ingested_at, line_id). Rows are cut into blocks by arrival hour;
    block maxima are prefix-maxed over the few blocks, and a window partitioned by
    block finishes the job, so no single task sees the whole batch.
    """
    blk = F.date_trunc("hour", F.col("ingested_at"))
    keyed = batch.withColumn("_blk", blk)
    block_max = keyed.groupBy("_blk").agg(F.max("written_at").alias("_bm"))
    before = Window.orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)  # one row per arrival hour
    block_start = block_max.select("_blk", F.max("_bm").over(before).alias("_before"))
    within = Window.partitionBy("_blk").orderBy("ingested_at", "line_id").rowsBetween(Window.unboundedPreceding, -1)
    out = keyed.join(block_start, "_blk").withColumn("_in", F.max("written_at").over(within))
    carried_col = F.lit(carried).cast("timestamp") if carried is not None else F.lit(None).cast("timestamp")
    prior = F.greatest(carried_col, F.col("_before"), F.col("_in"))
    return out.withColumn("prior_max", prior).drop("_blk", "_before", "_in")


def start_token_volume(stream: DataFrame, out_dir: str) -> None:
    """Per batch: flag late lines against the running maximum written_at, count the rest by hour."""
    spark = stream.sparkSession
    lines = distinct_lines(stream)
    state_path = os.path.join(out_dir, "max_written")
    hours_path = os.path.join(out_dir, "hours")
    late_path = os.path.join(out_dir, "late")

    def handle(batch: DataFrame, batch_id: int) -> None:
        carried = None
        if fs_exists(spark, state_path):
            prev = spark.read.parquet(state_path).where(F.col("batch_id") < batch_id)
            carried = prev.agg(F.max("max_written")).first()[0]
        flagged = _prior_max(batch, carried).withColumn(
            "late",
            F.coalesce(
                F.col("written_at") < F.col("prior_max") - F.expr(f"INTERVAL {LATE_AFTER_SECONDS} SECONDS"), F.lit(False)
            ),
        )
        flagged = flagged.persist()
        kept = flagged.where(~F.col("late"))
        hours = kept.groupBy(utc_hour(F.col("written_at")).alias("window_start")).agg(
            F.count(F.lit(1)).alias("lines"), F.sum(F.size(token_array("text"))).alias("tokens")
        )
        _batch_writer(hours_path)(hours, batch_id)
        _batch_writer(late_path)(flagged.where("late").select("line_id", "written_at", "ingested_at"), batch_id)
        mx = flagged.agg(F.max("written_at").alias("max_written"))
        _batch_writer(state_path)(mx, batch_id)
        flagged.unpersist()

    _run(lines.writeStream.foreachBatch(handle), os.path.join(out_dir, "_checkpoint"))


def token_volume(spark: SparkSession, out_dir: str) -> DataFrame:
    """window_start, lines, tokens per hour of writing time over the kept lines."""
    path = os.path.join(out_dir, "hours")
    if not fs_exists(spark, path):
        return spark.createDataFrame([], "window_start timestamp, lines bigint, tokens bigint")
    return spark.read.parquet(path).groupBy("window_start").agg(
        F.sum("lines").cast("long").alias("lines"), F.sum("tokens").cast("long").alias("tokens")
    )


def late_lines(spark: SparkSession, out_dir: str) -> DataFrame:
    """line_id, written_at, ingested_at of the lines dropped as late."""
    return spark.read.parquet(os.path.join(out_dir, "late")).drop("batch_id")


def run_token_volume(spark: SparkSession, landing_dir: str, out_dir: str) -> DataFrame:
    start_token_volume(read_line_stream(spark, landing_dir), out_dir)
    return token_volume(spark, out_dir)
