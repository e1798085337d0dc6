"""Token ids in directly addressable blocks.

An id is split into bytes. Level 0 holds the lowest byte of every id and a bitmap that
tells which ids go on; level 1 holds the next byte of those, and so on. A directory of
counts before every 512 bits of a bitmap gives the place of an id's next byte, so any
token is read without decoding those before it.

Blocks are rows of a Parquet table written by Spark, whose commit keeps the files whole
when a task is repeated: (shard, first, n_tokens, doc_ids, ends, levels, bitmaps, ranks).
Shards follow each other in the order of the documents, blocks of a shard by ``first``.
"""

from __future__ import annotations

import json
import os
import re
import sys
import zlib
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wordloom.session import ship_by_value

ship_by_value(__name__)

END_ID = 2
RANK_BITS = 512
#: A block is closed when it holds this many ids; a document is never split.
BLOCK_TOKENS = 1 << 19
#: Where a text may be cut without changing its ids.
WORD_START = re.compile(r" (?=\S)")
#: A space that does not start a word.
UNEVEN_SPACE = r" (?:[\s\v\x1c-\x1f\x{85}\pZ]|$)"
#: Characters of words whose ids an encoder holds before it starts afresh.
HELD_CHARACTERS = 1 << 23


def pack(ids: np.ndarray) -> tuple[list[bytes], list[bytes], list[bytes]]:
    """Levels, bitmaps and rank directories of unsigned 32-bit ids."""
    levels, bitmaps, ranks = [], [], []
    rest = ids.astype(np.uint32)
    while True:
        levels.append(rest.astype(np.uint8).tobytes())
        more = rest > 255
        if not more.any():
            return levels, bitmaps, ranks
        bitmaps.append(np.packbits(more, bitorder="little").tobytes())
        sums = np.add.reduceat(more, np.arange(0, len(more), RANK_BITS), dtype=np.int64)
        ranks.append(np.concatenate([[0], np.cumsum(sums)[:-1]]).astype("<u4").tobytes())
        rest = rest[more] >> 8


def token_at(place: int, levels: list[bytes], bitmaps: list[bytes], ranks: list[bytes]) -> int:
    """The id at ``place`` of a block: at most one directory entry and 64 bitmap bytes a level."""
    out = 0
    for k, level in enumerate(levels):
        out |= level[place] << 8 * k
        if k == len(bitmaps) or not bitmaps[k][place >> 3] >> (place & 7) & 1:
            break
        group = place // RANK_BITS
        before = int.from_bytes(bitmaps[k][group * RANK_BITS // 8 : place // 8 + 1], "little")
        before &= (1 << (place - group * RANK_BITS)) - 1
        place = int.from_bytes(ranks[k][4 * group : 4 * group + 4], "little") + before.bit_count()
    return out


def unpack(levels: list[bytes], bitmaps: list[bytes]) -> np.ndarray:
    """All ids of a block."""
    out = np.frombuffer(levels[0], np.uint8).astype(np.uint32)
    places = np.arange(len(out))
    for k, bitmap in enumerate(bitmaps):
        more = np.unpackbits(np.frombuffer(bitmap, np.uint8), count=len(places), bitorder="little").astype(bool)
        places = places[more]
        out[places] |= np.frombuffer(levels[k + 1], np.uint8).astype(np.uint32) << np.uint32(8 * (k + 1))
    return out


class Encoder:
    """Token ids of texts, with the ids of words met before kept at hand.

    Byte-level tokenizers start a new word at every space before another character, so the
    parts of a text between such places are encoded one by one, and most of them once only.
    With any other tokenizer, texts are encoded whole.
    """

    def __init__(self, tokenizer_file: str) -> None:
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        plan = json.loads(self.tokenizer.to_str())
        words = plan["pre_tokenizer"] or {}
        self.by_word = (
            (words.get("type"), words.get("use_regex"), words.get("add_prefix_space")) == ("ByteLevel", True, False)
            and plan["normalizer"] is None
            and not any(t["lstrip"] or t["rstrip"] or t["single_word"] or " " in t["content"] for t in plan["added_tokens"])
        )
        # Whether an id opens with a space ("\u0120" in byte-level vocabularies), which tells the words of a text apart.
        self.opens = np.zeros(max(self.tokenizer.get_vocab().values(), default=0) + 1, bool)
        self.opens[[i for t, i in self.tokenizer.get_vocab(with_added_tokens=False).items() if t.startswith("\u0120")]] = True
        self.known: dict[str, bytes] = {}
        self.held = 0

    def __call__(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """The ids of each text, without any that mark its start or end; none for NULL."""
        for k in range(0, len(texts), 64):
            group = pc.fill_null(texts.slice(k, 64), "")
            if not self.by_word:
                for one in self.tokenizer.encode_batch_fast(group.to_pylist(), add_special_tokens=False):
                    yield np.array(one.ids, np.uint32)
                continue
            uneven = pc.match_substring_regex(group, UNEVEN_SPACE).to_pylist()
            words = [WORD_START.split(t) if u else t.split(" ") for t, u in zip(group.to_pylist(), uneven)]
            # No space comes before a text's first word, so that one is not looked up.
            firsts = self.tokenizer.encode_batch_fast([w.pop(0) for w in words], add_special_tokens=False)
            self._learn(set().union(*words))
            for first, rest in zip(firsts, words):
                yield np.frombuffer(array("I", first.ids).tobytes() + b"".join(map(self.known.__getitem__, rest)), np.uint32)

    def _learn(self, words: set[str]) -> None:
        """Hold the ids of all ``words``, each with a space before it."""
        if self.held > HELD_CHARACTERS:
            self.known, self.held = {}, 0
        new = words.difference(self.known)
        self.held += sum(map(len, new))
        # Words with spaces inside are encoded one by one, all others as one text that is cut where ids open with a space.
        single = [w for w in new if " " in w]
        joined = list(new.difference(single))
        for k in range(0, len(joined), 4096):
            part = joined[k : k + 4096]
            [text] = self.tokenizer.encode_batch_fast([" ".join(["", *part])], add_special_tokens=False)
            ids = np.array(text.ids, np.uint32)
            starts = np.flatnonzero(self.opens[ids])
            if len(starts) != len(part):  # white space before an added token can hide a word's start
                single += part
                continue
            data, cuts = ids.tobytes(), [*(4 * starts).tolist(), 4 * len(ids)]
            self.known.update(zip(part, map(data.__getitem__, map(slice, cuts, cuts[1:]))))
        for word, one in zip(single, self.tokenizer.encode_batch_fast([" " + x for x in single], add_special_tokens=False)):
            self.known[word] = array("I", one.ids).tobytes()


def worker_encoder(tokenizer_file: str) -> Encoder:
    """This process's encoder for a vocabulary, so that the tasks of a Python worker share the words met."""
    held = vars(sys).setdefault("_wordloom_encoders", {})
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # a task has one core
    if tokenizer_file not in held:
        held[tokenizer_file] = Encoder(tokenizer_file)
    return held[tokenizer_file]


def write_tokens(
    docs: DataFrame, path: str, tokenizer_file: str, end_id: int = END_ID, id_col: str = "doc_id", text_col: str = "text",
    order: Column | None = None,
) -> None:
    """Encode every text, add ``end_id``, and write the blocks to ``path`` in ascending order of ``order``.

    ``order`` is an expression over ``docs``, by default the id. NULLs come first; rows
    alike in it follow each other in the order of their ids, then of their texts. NULL texts
    count as empty: they hold the end id alone.
    """

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = worker_encoder(tokenizer_file)
        shard, first, held, names = TaskContext.get().partitionId(), 0, [], []

        def block() -> pa.RecordBatch:
            ids = np.concatenate(held)
            parts = [[x] for x in pack(ids)]
            ends = np.cumsum([len(x) for x in held])
            columns = [pa.array([shard], pa.int32()), pa.array([first], pa.int64()), pa.array([len(ids)], pa.int64())]
            columns += [pa.array([names], pa.list_(kind)), pa.array([ends], pa.list_(pa.int64()))]
            columns += [pa.array(x, pa.list_(pa.binary())) for x in parts]
            return pa.RecordBatch.from_arrays(columns, names=["shard", "first", "n_tokens", "doc_ids", "ends", "levels", "bitmaps", "ranks"])

        size, kind = 0, None
        for batch in batches:
            kind = batch.column(0).type
            for name, ids in zip(batch.column(0).to_pylist(), encode(batch.column(1))):
                names.append(name)
                held.append(np.append(ids, np.uint32(end_id)))
                size += len(held[-1])
                if size >= BLOCK_TOKENS:
                    yield block()
                    first, size, held, names = first + size, 0, [], []
        if held:
            yield block()

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), *([] if order is None else [order.alias("order")]))
    kind = rows.schema["id"].dataType.simpleString()
    keys = ["id", "text"] if order is None else ["order", "id", "text"]
    rows = rows.repartitionByRange(keys[0]).sortWithinPartitions(*keys).select("id", "text")
    parts = "levels array<binary>, bitmaps array<binary>, ranks array<binary>"
    out = rows.mapInArrow(blocks, f"shard int, first bigint, n_tokens bigint, doc_ids array<{kind}>, ends array<bigint>, {parts}")
    out.write.parquet(path)


def token_index(spark: SparkSession, path: str) -> DataFrame:
    """(doc_id, start, n_tokens, ids_crc32) of every document in the files at ``path``.

    ``start`` counts all ids before the document. ``ids_crc32`` covers the document's ids,
    the end id included, as little-endian unsigned 32-bit integers.
    """
    table = spark.read.parquet(path)
    kind = table.schema["doc_ids"].dataType.elementType.simpleString()

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                shard, first, names, ends, levels, bitmaps = (c[row] for c in batch.columns)
                data = memoryview(unpack(levels.as_py(), bitmaps.as_py()).astype("<u4").tobytes())
                ends = ends.values.to_numpy()
                starts = np.concatenate([[0], ends[:-1]])
                sums = [zlib.crc32(data[4 * s : 4 * e]) for s, e in zip(starts.tolist(), ends.tolist())]
                columns = [pa.array([shard.as_py()] * len(ends), pa.int32()), names.values, pa.array(starts + first.as_py()), pa.array(ends - starts), pa.array(sums, pa.int64())]
                yield pa.RecordBatch.from_arrays(columns, names=["shard", "doc_id", "start", "n_tokens", "ids_crc32"])

    found = table.select("shard", "first", "doc_ids", "ends", "levels", "bitmaps").mapInArrow(
        documents, f"shard int, doc_id {kind}, start bigint, n_tokens bigint, ids_crc32 bigint"
    )
    # One row per shard.
    totals = table.groupBy("shard").agg(F.sum("n_tokens").alias("n"))
    before = F.coalesce(F.sum("n").over(Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    shards = totals.select("shard", before.alias("before"))
    return found.join(F.broadcast(shards), "shard").select("doc_id", (F.col("start") + F.col("before")).alias("start"), "n_tokens", "ids_crc32")
