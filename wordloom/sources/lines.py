"""Landing delivered corpus lines.

A line may be delivered more than once; copies repeat the whole row, so one copy per
``line_id`` is kept. Lines whose text is NULL or holds only whitespace are set aside
in a quarantine with a reason instead of being silently dropped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.text import is_blank

LINE_COLUMNS = ["line_id", "corpus", "doc_key", "line_no", "text", "lang", "written_at", "ingested_at"]


def ingest(text_lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(clean, quarantine): usable distinct lines, and (line_id, reason) for the rest."""
    distinct = text_lines.select(*LINE_COLUMNS).dropDuplicates(["line_id"])
    reason = F.when(F.col("text").isNull(), F.lit("null_text")).when(is_blank("text"), F.lit("blank_text"))
    flagged = distinct.withColumn("reason", reason)
    clean = flagged.where(F.col("reason").isNull()).drop("reason")
    quarantine = flagged.where(F.col("reason").isNotNull()).select("line_id", "reason")
    return clean, quarantine


def write_ingest(text_lines: DataFrame, clean_path: str, quarantine_path: str) -> None:
    """Write both outputs; re-running on the same input replaces them with the same rows."""
    distinct = text_lines.select(*LINE_COLUMNS).dropDuplicates(["line_id"])
    reason = F.when(F.col("text").isNull(), F.lit("null_text")).when(is_blank("text"), F.lit("blank_text"))
    flagged = distinct.withColumn("reason", reason)
    flagged.write.mode("overwrite").partitionBy("reason").parquet(clean_path + "_all")
    spark = text_lines.sparkSession
    landed = spark.read.parquet(clean_path + "_all")
    landed.where(F.col("reason").isNull()).drop("reason").write.mode("overwrite").parquet(clean_path)
    landed.where(F.col("reason").isNotNull()).select("line_id", "reason").write.mode("overwrite").parquet(quarantine_path)
