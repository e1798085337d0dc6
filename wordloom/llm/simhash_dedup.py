"""Near-duplicate documents by SimHash: a byte-position index with count filtering.

A fingerprint has 64 bits in 8 bytes. Two fingerprints that differ in at most 4 bits
have at least 4 bytes in common, at the same positions. The index lists distinct
fingerprints under the bytes at three positions, for a set of position triples of
which every choice of 4 positions holds one. Fingerprints that meet in a list tally the
bytes they share; pairs with enough of them are verified bit by bit.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wordloom.llm.staging import connected_components, stored
from wordloom.session import ship_by_value

ship_by_value(__name__)

HASH_SEED = 42
#: Fingerprints compared with each other in one step; longer lists are cut into blocks.
LIST_BLOCK = 4096


def fingerprint(text: str | None, shingle_words: int) -> int:
    """Signed 64-bit SimHash of the text's word shingles; 0 without words.

    Words are runs without ASCII white space, A-Z lower-cased. A text shorter than a
    shingle is one shingle. A bit is set if it is set in over half the shingle hashes.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    size = min(shingle_words, len(words))
    line = b" ".join(words)
    gaps = np.flatnonzero(np.frombuffer(line, np.uint8) == 32)
    starts = [0, *(gaps + 1).tolist()][: len(words) - size + 1]
    ends = [*gaps.tolist(), len(line)][size - 1 :]
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(line[s:e], HASH_SEED) for s, e in zip(starts, ends)], np.uint64)
    ones = np.zeros(64, np.int64)
    for k in range(0, len(hashes), 1 << 16):
        octets = hashes[k : k + (1 << 16)].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(octets, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view(np.int64)[0])


def fingerprints(docs: DataFrame, shingle_words: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(``id_col``, fingerprint) for every row of ``docs``."""

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = [fingerprint(t.as_py(), shingle_words) for t in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(values, pa.int64())], names=["id", "fingerprint"])

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(hashed, f"id {kind}, fingerprint bigint").withColumnRenamed("id", id_col)


def key_positions(max_bits: int) -> list[tuple[int, ...]]:
    """Byte positions to index by, so that fingerprints within ``max_bits`` meet in a list.

    They share at least ``8 - max_bits`` bytes. For 4 shared bytes or more, the positions
    fall into three rings; a triple inside one ring, or of two positions in a ring and
    one in the next, is part of any 4 positions.
    """
    if max_bits > 4:
        return list(combinations(range(8), 8 - max_bits))
    ring = [0, 0, 0, 1, 1, 1, 2, 2]
    wanted = {(3, 0, 0), (0, 3, 0), (2, 1, 0), (0, 2, 1), (1, 0, 2)}
    return [t for t in combinations(range(8), 3) if tuple([ring[p] for p in t].count(r) for r in range(3)) in wanted]


def _bytes_at(value: Column, positions: tuple[int, ...], list_no: int) -> Column:
    key = F.lit(list_no).cast("bigint")
    for p in positions:
        key = F.shiftleft(key, 8).bitwiseOR(F.shiftrightunsigned(value, 8 * p).bitwiseAND(255))
    return key


def linked_in_list(values: np.ndarray, max_bits: int) -> np.ndarray:
    """For each fingerprint of a list, the index of the first one it is linked with, directly or in steps."""
    octets = values.view(np.uint8).reshape(-1, 8)
    left, right = [], []
    for k in range(0, len(values), 256):
        tally = np.zeros((min(256, len(values) - k), len(values)), np.int8)
        for p in range(8):
            tally += octets[k : k + 256, p, None] == octets[None, :, p]
        i, j = np.nonzero(tally >= 8 - max_bits)
        i += k
        near = (i < j) & (np.bitwise_count(values[i] ^ values[j]) <= max_bits)
        left.append(i[near])
        right.append(j[near])
    i, j = np.concatenate(left), np.concatenate(right)
    first = np.arange(len(values))
    while True:
        low = np.minimum(first[i], first[j])
        after = first.copy()
        np.minimum.at(after, i, low)
        np.minimum.at(after, j, low)
        np.minimum.at(after, first[i], low)
        np.minimum.at(after, first[j], low)
        after = after[after]
        if (after == first).all():
            return first
        first = after


def linked_fingerprints(distinct: DataFrame, max_bits: int) -> DataFrame:
    """Edges (a, b) that connect the same fingerprints as all pairs within ``max_bits`` would.

    Each list yields at most one edge per fingerprint. A list above ``LIST_BLOCK`` is cut
    into blocks, and every pair of blocks is compared in its own group.
    """
    value = F.col("fingerprint")
    keys = [_bytes_at(value, p, n) for n, p in enumerate(key_positions(max_bits), 1)]
    postings = distinct.select("fingerprint", F.explode(F.array(*keys)).alias("key"))
    shared = postings.groupBy("key").count().where("count > 1")
    blocks = F.ceil(F.col("count") / LIST_BLOCK)
    own = F.pmod(F.xxhash64("fingerprint"), F.col("blocks"))
    cells = F.transform(
        F.sequence(F.lit(0).cast("bigint"), F.col("blocks") - 1),
        lambda other: F.least(own, other) * F.col("blocks") + F.greatest(own, other),
    )
    lists = (
        postings.join(shared, "key")
        .withColumn("blocks", blocks)
        .select("key", "fingerprint", F.explode(cells).alias("cell"))
        .groupBy("key", "cell")
        .agg(F.collect_list("fingerprint").alias("list"))
        .select("list")
    )

    def edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            a, b = [np.empty(0, np.int64)], [np.empty(0, np.int64)]
            for row in batch.column(0):
                values = row.values.to_numpy(zero_copy_only=False)
                first = linked_in_list(values, max_bits)
                moved = first != np.arange(len(values))
                a.append(values[moved])
                b.append(values[first[moved]])
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(a)), pa.array(np.concatenate(b))], names=["a", "b"])

    return lists.mapInArrow(edges, "a bigint, b bigint")


def near_duplicates(
    docs: DataFrame, shingle_words: int = 4, max_bits: int = 4, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """One row per row of ``docs``: (``id_col``, fingerprint bigint, component_id).

    ``component_id`` is the smallest id that is reachable by fingerprints differing in at
    most ``max_bits`` bits. Equal fingerprints are compared once. NULL and blank texts
    have fingerprint 0 and link like any other; rows that repeat an id are kept; a row
    with a NULL id takes part, and a component of such rows alone has a NULL id. Other
    columns are not read. An empty table gives no rows.
    """
    marked = stored(fingerprints(docs, shingle_words, id_col, text_col), "fingerprints")
    distinct = stored(marked.groupBy("fingerprint").agg(F.min(id_col).alias("first_id")), "distinct-fingerprints")
    roots = stored(connected_components(linked_fingerprints(distinct, max_bits)), "fingerprint-roots")
    linked = distinct.join(roots.withColumnRenamed("node", "fingerprint"), "fingerprint", "left")
    linked = linked.withColumn("root", F.coalesce("root", "fingerprint"))
    smallest = linked.groupBy("root").agg(F.min("first_id").alias("component_id"))
    classes = linked.select("fingerprint", "root").join(smallest, "root").select("fingerprint", "component_id")
    return marked.join(classes, "fingerprint").select(id_col, "fingerprint", "component_id")
