"""Skip-gram pairs, pair counts and batch order."""

from __future__ import annotations

import random
from collections import Counter

from pyspark.sql import functions as F

from wordloom.functions.random import permuted
from wordloom.operators import corpus as C
from wordloom.operators import pairs as P
from wordloom.operators import sampling as S
from wordloom.plans.corpus_jobs import count_cooccurrences


def _seq(spark, ids, radii=None, doc="d"):
    rows = [(doc, i, w, (radii[i] if radii else 0)) for i, w in enumerate(ids)]
    return spark.createDataFrame(rows, "doc_key string, pos long, word_id int, radius int")


def _pairs(df):
    return sorted((r.center_id, r.context_id) for r in df.collect())


def test_fixed_window_one(spark):
    got = _pairs(P.window_pairs(_seq(spark, [0, 1, 2, 3]), 1))
    assert got == sorted([(0, 1), (1, 0), (1, 2), (2, 1), (2, 3), (3, 2)])


def test_fixed_window_two_and_count(spark):
    got = _pairs(P.window_pairs(_seq(spark, [0, 1, 2, 3]), 2))
    expected = [(0, 1), (1, 0), (1, 2), (2, 1), (2, 3), (3, 2), (2, 0), (3, 1), (0, 2), (1, 3)]
    assert got == sorted(expected)
    n = spark.range(1).select(F.lit(4).cast("long").alias("n"))
    assert n.select(P.pair_count_closed_form(F.col("n"), 2)).first()[0] == 10


def test_dynamic_radius_belongs_to_center(spark):
    seq = _seq(spark, [0, 1, 2, 3], radii=[1, 2, 1, 2])
    got = _pairs(P.window_pairs(seq, 2, radius_col="radius"))
    expected = [(0, 1), (1, 0), (1, 2), (2, 1), (2, 3), (3, 2), (3, 1), (1, 3)]
    assert got == sorted(expected)


def test_no_pairs_for_short_documents_or_zero_window(spark):
    assert P.window_pairs(_seq(spark, [7]), 3).count() == 0
    assert P.window_pairs(_seq(spark, [1, 2, 3]), 0).count() == 0


def test_word_pairs_with_itself_at_another_position(spark):
    assert _pairs(P.window_pairs(_seq(spark, [5, 5]), 1)) == [(5, 5), (5, 5)]


def test_chunked_pairs_equal_brute_force(spark):
    rng = random.Random(7)
    ids = [rng.randrange(20) for _ in range(257)]
    got = P.window_pairs(_seq(spark, ids), 5, chunk=16)
    brute = sorted(
        (p, o, ids[p], ids[p + o]) for p in range(len(ids)) for o in range(-5, 6) if o and 0 <= p + o < len(ids)
    )
    assert sorted((r.pos, r.offset, r.center_id, r.context_id) for r in got.collect()) == brute
    n = spark.range(1).select(F.lit(len(ids)).cast("long").alias("n"))
    assert n.select(P.pair_count_closed_form(F.col("n"), 5)).first()[0] == len(brute)


def test_unshuffled_batches_follow_distance_then_side_then_position(spark):
    pairs = P.window_pairs(_seq(spark, [0, 1, 2, 3]), 1)
    b = S.assign_batches(pairs, 2).orderBy("batch_id", F.abs("offset"), F.col("offset") > 0, "doc_key", "pos").collect()
    batches = {}
    for r in b:
        batches.setdefault(r.batch_id, []).append((r.center_id, r.context_id))
    assert batches == {0: [(1, 0), (2, 1)], 1: [(3, 2), (0, 1)], 2: [(1, 2), (2, 3)]}


def test_unshuffled_dynamic_batch(spark):
    seq = _seq(spark, [0, 1, 2, 3], radii=[1, 2, 1, 2])
    b = S.assign_batches(P.window_pairs(seq, 2, radius_col="radius"), 8)
    rows = b.orderBy(F.abs("offset"), F.col("offset") > 0, "pos").collect()
    assert {r.batch_id for r in rows} == {0}
    assert [(r.center_id, r.context_id) for r in rows] == [
        (1, 0), (2, 1), (3, 2), (0, 1), (1, 2), (2, 3), (3, 1), (1, 3)
    ]


def test_shuffled_batches_are_a_repeatable_permutation(spark):
    pairs = P.window_pairs(_seq(spark, list(range(30))), 2)
    a = S.shuffle_batches(pairs, 7, seed=3).select("pos", "offset", "batch_id")
    b = S.shuffle_batches(pairs.repartition(5), 7, seed=3).select("pos", "offset", "batch_id")
    assert sorted(a.collect()) == sorted(b.collect())
    sizes = sorted(r["count"] for r in a.groupBy("batch_id").count().collect())
    n = pairs.count()
    assert sum(sizes) == n and sizes.count(7) == n // 7
    other = S.shuffle_batches(pairs, 7, seed=3, epoch=2).select("pos", "offset", "batch_id")
    assert sorted(a.collect()) != sorted(other.collect())


def test_all_pairs_of_a_window_are_shuffled_in_place(spark):
    rows = [(doc, p, p) for doc, n in {"b": 700, "a": 1, "c": 3, "d": 1200}.items() for p in range(n)]
    seq = spark.createDataFrame(rows, "doc_key string, pos long, word_id int")
    pairs = P.window_pairs(seq, 2)
    first, again, other = (
        {tuple(r)[:3]: r.batch_id for r in S.shuffle_window_batches(p, C.doc_sizes(seq), 2, 10, seed=3, epoch=e).collect()}
        for p, e in ((pairs, 1), (pairs.repartition(5), 1), (pairs, 2))
    )
    assert first == again and first.keys() == other.keys() and first != other
    for batches in (first, other):
        sizes = Counter(batches.values())
        assert len(batches) == pairs.count() and sorted(sizes) == list(range(len(sizes)))
        assert all(n == 10 for b, n in sizes.items() if b < len(sizes) - 1)
    # Neighbours in the unshuffled order are as far apart as any two pairs: a third of all batches.
    gaps = [abs(first["d", p, 1] - first["d", p + 1, 1]) for p in range(1198)]
    assert abs(sum(gaps) / len(gaps) / len(set(first.values())) - 1 / 3) < 0.04


def test_numbers_are_permuted_whatever_their_count(spark):
    for n in (1, 2, 3, 5, 99, 10007):
        got = permuted(spark.range(n), "id", n, 7, "test").collect()
        assert sorted(r.id for r in got) == list(range(n))


def test_scattered_tokens_are_packed_in_order(spark):
    rows = [(e, k % 7, f"d{k % 7 % 2}", k, k * 3) for k in range(60) for e in (1, 2)]
    tokens = spark.createDataFrame(rows, "epoch int, line_id long, doc_key string, i int, word_id int").repartition(3)
    got = {(r.epoch, r.line_id, r.doc_key): (r.i, r.word_id) for r in C.packed(tokens, ["epoch", "line_id", "doc_key"], ["i", "word_id"]).collect()}
    assert got == {(e, x, f"d{x % 2}"): (list(range(x, 60, 7)), list(range(3 * x, 180, 21))) for e in (1, 2) for x in range(7)}


def test_batches_by_document_sizes_equal_sorted_ones(spark):
    sizes = {"b": 7, "a": 1, "c": 3, "d": 12}
    rows = [(doc, p, (p * 5 + len(doc)) % 11) for doc, n in sizes.items() for p in range(n)]
    seq = spark.createDataFrame(rows, "doc_key string, pos long, word_id int")
    for window in (1, 3, 9):
        pairs = P.window_pairs(seq, window)
        got = S.assign_window_batches(pairs, C.doc_sizes(seq), window, 4)
        assert sorted(map(tuple, got.collect())) == sorted(map(tuple, S.assign_batches(pairs, 4).collect()))
    assert S.assign_window_batches(P.window_pairs(seq, 0), C.doc_sizes(seq), 0, 4).count() == 0


def test_rare_words_are_found_like_frequent_ones(spark):
    vocab = spark.createDataFrame([(k, f"w{k}", 9 - k) for k in range(6)], "word_id int, word string, count long")
    tokens = spark.createDataFrame([(k, f"w{k * k % 8}") for k in range(40)] + [(99, None)], "i long, word string")
    got = [sorted(map(tuple, C.look_up(tokens, vocab, "word", most).select("i", "word", "word_id", "count").collect())) for most in (2, 100)]
    assert got[0] == got[1] == sorted((k, f"w{k * k % 8}", k * k % 8, 9 - k * k % 8) for k in range(40) if k * k % 8 < 6)


def test_single_tokens_are_not_sorted_for_their_contexts(spark, capsys):
    P.window_pairs(_seq(spark, list(range(30))), 2).explain()
    plan = capsys.readouterr().out
    assert "MapInArrow" in plan and "Window" not in plan


def test_cooccurrences_count_both_orders_from_the_contexts_ahead(spark):
    rng = random.Random(8)
    docs = {doc: [rng.randrange(9) for _ in range(n)] for doc, n in {"a": 40, "b": 1, "c": 3}.items()}
    rows = [(doc, p, w) for doc, ids in docs.items() for p, w in enumerate(ids)]
    seq = spark.createDataFrame(rows, "doc_key string, pos long, word_id int")
    ahead = [(ids[p], ids[p + o]) for ids in docs.values() for p in range(len(ids)) for o in range(1, 4) if p + o < len(ids)]
    assert _pairs(P.window_pairs(seq, 3, ahead_only=True)) == sorted(ahead)
    both = Counter(ahead + [(b, a) for a, b in ahead])
    assert {(r.center_id, r.context_id): r.pairs for r in count_cooccurrences(seq, 3).collect()} == both
