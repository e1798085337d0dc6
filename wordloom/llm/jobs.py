"""The text-preparation operators applied to a folder of tables."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wordloom.llm import decontamination, embedding_dedup, language_id, line_dedup, main_text, mixing, simhash_dedup, suffix_tree_lm, token_counts, token_files
from wordloom.session import scratch_path


def _table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir}/{name}.parquet")


def _fold(parts: int) -> Column:
    """Part of the documents that a row belongs to, fixed by its id."""
    return F.crc32(F.col("doc_id").cast("string")) % parts


def tokenizer_file() -> str:
    """The byte-level vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def benchmark_leaks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How many words of each document lie in ten-word passages of the benchmark, and of how many items."""
    found = decontamination.leak_report(_table(spark, sf_dir, "documents"), _table(spark, sf_dir, "benchmark"))
    names = F.array_sort(F.transform("items", lambda i: i.cast("string")))
    return found.select(
        F.col("id").alias("doc_id"),
        "n_words",
        "n_hit",
        F.size("items").cast("bigint").alias("n_items"),
        F.sha2(F.concat_ws(",", names).cast("binary"), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def near_duplicate_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Group of near-duplicates of each document, by fingerprints within four bits."""
    found = simhash_dedup.near_duplicates(_table(spark, sf_dir, "documents"), shingle_words=4, max_bits=4)
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Language of each document, learned from three quarters of the labelled documents."""
    docs = _table(spark, sf_dir, "documents").select("doc_id", "text", "lang", (_fold(4) == 2).alias("held_out"))
    languages = language_id.learn(docs.where("not held_out"))
    return language_id.identify(docs.drop("lang"), languages).select("doc_id", "held_out", "lang_pred", "score")


def mixed_sources(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Documents repeated so that each source weighs as its size to the power 0.7, in random order."""
    docs = _table(spark, sf_dir, "documents")
    sizes = mixing.source_sizes(docs)
    return mixing.mix(docs, mixing.tempered_weights(sizes), sizes)


def token_file_index(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the ids of all documents to token files; place, length and checksum of each as read back."""
    path = scratch_path(spark, "token-files")
    token_files.write_tokens(_table(spark, sf_dir, "documents"), path, tokenizer_file())
    return token_files.token_index(spark, path)


def document_token_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the ids of all documents to flat files without an index; count each document's tokens in them."""
    path = scratch_path(spark, "flat-tokens")
    token_counts.write_flat(_table(spark, sf_dir, "documents"), path, tokenizer_file())
    return token_counts.count_tokens(spark, path)


def documents_without_repeated_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Documents without the passages of three lines or more, or of over 50 words, that an earlier document has."""
    return line_dedup.remove_repeated_lines(_table(spark, sf_dir, "documents"))


def text_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Log10 probability of each document, by word counts and by a suffix tree of nine tenths of the documents."""
    docs = _table(spark, sf_dir, "documents")
    found = suffix_tree_lm.score(docs, docs.where(_fold(10) != 0))
    return found.withColumn("held_out", _fold(10) == 0)


def near_duplicate_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Links and group of each embedding, by a cosine of 0.95 or more; the first of a group is kept."""
    found = embedding_dedup.near_duplicates(_table(spark, sf_dir, "embeddings"))
    return found.withColumn("kept", F.col("vec_id") == F.col("component_id"))


def page_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Main text of each web page, and its length."""
    found = main_text.main_texts(_table(spark, sf_dir, "pages"))
    return found.withColumn("n_chars", F.length("text").cast("bigint"))
