"""From raw documents to token files: the stages of corpus preparation, in order.

Each stage takes the documents that the one before kept and returns a DataFrame, which
is written as Parquet and read again for the next stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordloom.llm import decontamination, jobs, language_id, mixing, simhash_dedup, token_files
from wordloom.llm.staging import stored
from wordloom.session import scratch_path


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose text is in a language that the labelled documents teach; texts without a letter go.

    Without labelled documents only the latter go.
    """
    languages = language_id.learn(docs)
    if not languages:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    # The other columns are one column meanwhile, so that no added one replaces them.
    others = F.struct(*(c for c in docs.columns if c != "text"))
    found = language_id.identify(docs.select(others.alias("row"), "text"), languages).where(F.col("lang_pred") != language_id.UNKNOWN)
    return found.select(*(c if c == "text" else F.col("row")[c].alias(c) for c in docs.columns))


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near-duplicates, chosen by row, whatever the ids."""
    rows = stored(docs.select(F.struct("*").alias("row"), F.monotonically_increasing_id().alias("number")), "numbered-documents")
    groups = simhash_dedup.near_duplicates(rows.select("number", "row.text"), shingle_words=4, max_bits=4, id_col="number")
    kept = groups.where("number = component_id").select("number")
    return rows.join(kept, "number", "left_semi").select("row.*")


def remove_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without any ten-word passage of the benchmark."""
    return decontamination.without_leaks(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents repeated so that each source weighs as its size to the power 0.7, in random order; ``copy`` numbers the copies."""
    sizes = mixing.source_sizes(docs)
    return mixing.mix(docs, mixing.tempered_weights(sizes), sizes)


def write_token_files(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token files of all documents in random order, copies apart; returns each one's place, length and checksum in them."""
    path = scratch_path(spark, "token-files")
    order = F.xxhash64(F.lit(mixing.SEED + 2), "doc_id", "text", "copy")
    token_files.write_tokens(docs, path, jobs.tokenizer_file(), order=order)
    return token_files.token_index(spark, path)


STAGES = [
    ("language identification", keep_known_languages),
    ("near-duplicate removal", keep_one_of_each_group),
    ("benchmark decontamination", remove_benchmark_leaks),
    ("source mixing", mix_sources),
    ("token files", write_token_files),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents`` of ``sf_dir``; the last stage's result."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        path = scratch_path(spark, name.replace(" ", "-"))
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
