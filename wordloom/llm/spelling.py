"""Grouping of spelling variants: words that differ by one letter hang on the much more frequent one.

Two words are near if one insertion, deletion or replacement of a letter turns one into
the other. One such edit can touch only one of two disjoint bigrams. So each word gets two
disjoint pivots among its rarest bigrams; a near word has one of them among its own rarest
bigrams, at the same distance from the beginning or from the end. The letters on that side
of the pivot are the same too, and so are the last letters on the other side, unless the
edit is there. A join on these parts finds the candidates, and an edit distance decides.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wordloom.llm.staging import stored
from wordloom.session import ship_by_value

ship_by_value(__name__)

# Latin letters: A-Z, a-z and U+00C0 to U+00FF.
LETTERS = r"A-Za-zÀ-ÿ"
LEAST_LENGTH = 7
LEAST_COUNT = 2
# A form is this many times as frequent as its variant.
LEAST_RATIO = 10
# Two words one edit apart share one of this many rarest bigrams.
PREFIX_GRAMS = 3
# Letters at either end of a word that are compared along with a pivot.
EDGE = 3


def word_counts(docs: DataFrame, least_length: int = LEAST_LENGTH, text_col: str = "text") -> DataFrame:
    """(word, n): runs of letters of at least ``least_length``, with A-Z in lower case."""
    runs = F.regexp_extract_all(F.col(text_col), F.lit(f"[{LETTERS}]{{{least_length},}}"), 0)
    counts = docs.select(F.explode(runs).alias("word")).groupBy("word").agg(F.count("*").alias("n"))
    lower = F.translate("word", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return counts.groupBy(lower.alias("word")).agg(F.sum("n").alias("n"))


def gram_counts(words: DataFrame) -> dict[str, int]:
    """In how many places of all ``words`` each bigram stands. The letters bound their number to 13,500."""
    grams = F.transform(F.sequence(F.lit(1), F.length("word") - 1), lambda k: F.substring("word", k, F.lit(2)))
    return dict(words.select(F.explode(grams).alias("gram")).groupBy("gram").count().toLocalIterator())


def pivots(word: str, counts: dict[str, int]) -> tuple[tuple[int, str], list[int], tuple[int, int]]:
    """The last of a word's rarest bigrams, the places of all of them, and the two pivots' places.

    The rarest bigrams are the first three by count, and the last one's repeats. The
    pivots are the pair among them that does not overlap and has the smallest sum of counts.
    """
    order = [(counts[word[k : k + 2]], word[k : k + 2]) for k in range(len(word) - 1)]
    last = sorted(order)[PREFIX_GRAMS - 1]
    prefix = [k for k, gram in enumerate(order) if gram <= last]
    # From left to right: the best single bigram that ends before k, and the best pair so far.
    pair, single, waiting = None, None, []
    for k in prefix:
        while waiting and waiting[0] <= k - 2:
            before = waiting.pop(0)
            single = min(filter(None, (single, (order[before][0], before))))
        if single:
            pair = min(filter(None, (pair, (single[0] + order[k][0], single[1], k))))
        waiting.append(k)
    return last, prefix, pair[1:]


def near_pairs(words: DataFrame) -> DataFrame:
    """(a, a_n, b, b_n): every pair of distinct ``words`` (word, n) that are one edit apart, once."""
    counts = gram_counts(words)

    def chosen(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [pivots(word, counts) for word in batch.column(0).to_pylist()]
            last = pa.array([f"{n:020d}{gram}" for (n, gram), _, _ in found], pa.string())
            places = pa.array([p for _, p, _ in found], pa.list_(pa.int32()))
            first, second = (pa.array([p[k] for _, _, p in found], pa.int32()) for k in (0, 1))
            yield pa.RecordBatch.from_arrays([*batch.columns, last, places, first, second], names=["word", "n", "last", "places", "first", "second"])

    marked = stored(words.mapInArrow(chosen, "word string, n bigint, last string, places array<int>, first int, second int"), "word-pivots")
    word, size = F.col("word"), F.length("word")
    part = lambda start, length=size: F.substring(word, F.lit(start) + 1 if isinstance(start, int) else start + 1, F.lit(length) if isinstance(length, int) else length)
    # What an edit leaves as it is, by where it lies: before the second pivot or not, in the outer letters or not.
    left = lambda at: F.concat(F.lit("<"), part(0, at + 2), F.lit("|"), part(size - EDGE))
    right = lambda at: F.concat(F.lit(">"), part(0, EDGE), F.lit("|"), part(at))
    head = lambda length: F.concat(F.lit("^"), part(0, length))
    tail = lambda start: F.concat(F.lit("$"), part(start))
    by_pivot = marked.select(
        word.alias("a"), F.col("n").alias("a_n"), F.col("last").alias("a_last"),
        F.explode(F.array(left(F.col("first")), right(F.col("second")), head(size - EDGE), tail(EDGE))).alias("part"),
    )
    inner = F.flatten(F.transform("places", lambda at: F.array(left(at), right(at))))
    outer = [x for longer in (-1, 0, 1) for x in (head(size - EDGE + longer), tail(EDGE + longer))]
    by_prefix = marked.select(
        word.alias("b"), F.col("n").alias("b_n"), F.col("last").alias("b_last"), F.explode(F.concat(inner, F.array(*outer))).alias("part"),
    )
    # The word whose rarest bigrams end first gives the pivots; the one that is left stands among the other's.
    met = by_pivot.join(by_prefix, "part").where("a_last < b_last or (a_last = b_last and a < b)")
    met = met.where((F.abs(F.length("a") - F.length("b")) <= 1) & (F.levenshtein("a", "b", 1) == 1))
    return met.select("a", "a_n", "b", "b_n").distinct()


def follow(forms: DataFrame) -> DataFrame:
    """(word, root): the last form that each word of ``forms`` (word, form) leads to."""
    roots = stored(forms.select("word", F.col("form").alias("root"), F.lit(True).alias("moved")), "word-roots")
    while roots.where("moved").limit(1).count():
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        roots = roots.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved"))
        roots = stored(roots, "word-roots")
    return roots.drop("moved")


def spelling_variants(
    docs: DataFrame, least_length: int = LEAST_LENGTH, least_count: int = LEAST_COUNT, least_ratio: int = LEAST_RATIO, text_col: str = "text",
) -> DataFrame:
    """(word, form, root, n, n_near, form_n) for every word of at least ``least_length`` letters and ``least_count`` places.

    ``form`` is the most frequent word one edit away if it is ``least_ratio`` times as
    frequent, else NULL; ties go to the first in code-point order. ``root`` is the end of
    the chain of forms, or the word itself. ``n_near`` counts the words one edit away.

    NULL and empty texts have no words, and texts may be of any length. Repeated rows count
    each time. ``least_length`` must be 4 or more, so that each word has three bigrams.
    """
    if least_length <= PREFIX_GRAMS:
        raise ValueError(f"words need at least {PREFIX_GRAMS + 1} letters")
    words = stored(word_counts(docs, least_length, text_col).where(F.col("n") >= least_count), "words")
    pairs = near_pairs(words)
    ends = F.array(*(F.struct(F.col(x).alias("word"), F.struct((-F.col(f"{y}_n")).alias("rank"), F.col(y).alias("form")).alias("near")) for x, y in ("ab", "ba")))
    near = pairs.select(F.inline(ends)).groupBy("word").agg(F.count("*").alias("n_near"), F.min("near").alias("near"))
    known = -F.col("near.rank") >= F.col("n") * least_ratio
    found = words.join(near, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).cast("bigint").alias("n_near"),
        F.when(known, F.col("near.form")).alias("form"), F.when(known, -F.col("near.rank")).alias("form_n"),
    )
    found = stored(found, "word-forms")
    roots = follow(found.where("form is not null"))
    return found.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
