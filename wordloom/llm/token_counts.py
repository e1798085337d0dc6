"""Token counts of documents from flat token files without an index.

A token file is nothing but ids of two or four bytes, stored plus one; 0 ends a document.
To count, files are cut into blocks that are searched for 0 as whole arrays. A running
maximum and a running count over the blocks of a file then tell where a document that
crosses blocks began, and how many came before it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wordloom.llm.token_files import worker_encoder
from wordloom.session import ship_by_value

ship_by_value(__name__)

BLOCK_BYTES = 1 << 20


def write_flat(docs: DataFrame, path: str, tokenizer_file: str, id_bytes: int = 2, text_col: str = "text") -> None:
    """Write the ids of every text to flat files, one file for each partition of ``docs``.

    Spark's text writer puts each document's bytes and, as the line's end, the id 0.
    NULL texts are written as empty documents.
    """

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = worker_encoder(tokenizer_file)
        if encode.tokenizer.get_vocab_size() >= 1 << 8 * id_bytes:
            raise ValueError(f"the vocabulary does not fit into {id_bytes} bytes an id")
        for batch in batches:
            ids = [(x + 1).astype(f"<u{id_bytes}").tobytes() for x in encode(batch.column(0))]
            yield pa.RecordBatch.from_arrays([pa.array(ids, pa.binary())], names=["ids"])

    rows = docs.select(F.col(text_col).alias("text")).mapInArrow(packed, "ids binary")
    rows.select(F.col("ids").cast("string")).write.option("lineSep", "\0" * id_bytes).text(path)


def count_tokens(spark: SparkSession, path: str, id_bytes: int = 2, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """One row per document in the files at ``path``: (file, document, start, n_tokens).

    ``document`` numbers the documents of a file from 0 and ``start`` is the first id's
    place in the file. Ends are not counted as tokens; a document may be empty. Ids after
    a file's last end belong to no document. Files hold up to 2 GB.
    """

    def ends(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for at, data in zip(batch.column(1).to_pylist(), batch.column(2)):
                ids = np.frombuffer(data.as_buffer(), f"<u{id_bytes}")
                found.append(np.flatnonzero(ids == 0) + at // id_bytes)
            columns = [batch.column(0), batch.column(1), pa.array(found, pa.list_(pa.int64()))]
            yield pa.RecordBatch.from_arrays(columns, names=["file", "at", "ends"])

    files = spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(path).where("length > 0")
    starts = F.sequence(F.lit(0).cast("bigint"), F.col("length") - 1, F.lit(block_bytes).cast("bigint"))
    blocks = files.select(F.element_at(F.split("path", "/"), -1).alias("file"), "content", F.explode(starts).alias("at"))
    blocks = blocks.select("file", "at", F.substring("content", F.col("at").cast("int") + 1, F.lit(block_bytes)).alias("data"))
    blocks = blocks.mapInArrow(ends, "file string, at bigint, ends array<bigint>")
    earlier = Window.partitionBy("file").orderBy("at").rowsBetween(Window.unboundedPreceding, -1)
    stitched = blocks.select(
        "file",
        "ends",
        F.coalesce(F.max(F.array_max("ends")).over(earlier) + 1, F.lit(0)).alias("open"),
        F.coalesce(F.sum(F.size("ends")).over(earlier), F.lit(0)).alias("before"),
    )
    each = stitched.select("file", "ends", "open", "before", F.posexplode("ends").alias("k", "end"))
    start = F.when(F.col("k") == 0, F.col("open")).otherwise(F.get("ends", F.col("k") - 1) + 1)
    return each.select("file", (F.col("before") + F.col("k")).alias("document"), start.alias("start"), (F.col("end") - start).alias("n_tokens"))
