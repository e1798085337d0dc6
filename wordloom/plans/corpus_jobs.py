"""Corpus jobs: from delivered lines to tokens, vocabulary, id sequences, pairs and counts.

Every job reads ``text_lines`` from ``tables_dir``, keeps one row per ``line_id`` and
tokenizes with the shared tokenizer (Unicode lowercase, split on whitespace runs,
punctuation kept). A document reads its lines by (line_no, line_id) and line
breaks do not separate tokens. The vocabulary keeps words seen at least
``min_count`` times, with ids from 0 by count descending, then word.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..operators import corpus as C
from ..operators import pairs as P
from ..operators import sampling as S
from ..functions.text import tokens as token_array
from ..session import materialize, scratch_path
from ..sources.lines import LINE_COLUMNS, ingest
from ..sources.tables import read_table


def _lines(spark: SparkSession, tables_dir: str, corpus: str | None = None,
           columns: tuple[str, ...] = C.TOKEN_LINE_COLUMNS) -> DataFrame:
    return C.clean_lines(read_table(spark, tables_dir, "text_lines"), corpus, columns)


def _vocab(spark, tables_dir, min_count=5, corpus=None, lower=True):
    # Vocabulary, ids and positions all read the tokens: the text is tokenized once.
    lines = C.with_tokens(_lines(spark, tables_dir, corpus), lower).withColumn("has_text", F.col("text").isNotNull())
    lines = C.stored(lines.drop("text"), "tokens")
    return lines, C.vocabulary(C.token_rows(lines, lower), min_count)


def _encoded(spark, tables_dir, min_count=5, corpus=None, lower=True, with_words=False):
    lines, vocab = _vocab(spark, tables_dir, min_count, corpus, lower)
    return lines, vocab, C.encode(lines, vocab, lower, with_words)


def ingest_text_lines(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Land distinct usable lines; NULL and blank lines go to a quarantine with a reason.

    Writes ``<out_dir>/lines`` and ``<out_dir>/quarantine`` and returns the clean table
    as written.
    """
    out = out_dir or scratch_path(spark, "ingest")
    clean, quarantine = ingest(read_table(spark, tables_dir, "text_lines"))
    clean.write.mode("overwrite").parquet(out + "/lines")
    quarantine.write.mode("overwrite").parquet(out + "/quarantine")
    return spark.read.parquet(out + "/lines").select(*LINE_COLUMNS)


def read_corpus(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per document: its non-NULL lines in order joined by newlines, n_lines, corpus, lang.

    Lines are first joined within blocks of consecutive line numbers, then blocks within
    the document, so no single sort covers a huge document's lines at once.
    """
    lines = _lines(spark, tables_dir, columns=(*C.TOKEN_LINE_COLUMNS, "corpus", "lang")).where(F.col("text").isNotNull())
    blocks = lines.groupBy("doc_key", C.line_block().alias("_blk")).agg(
        F.array_sort(F.collect_list(F.struct("line_no", "line_id", "text"))).alias("_ls"),
        F.min("corpus").alias("corpus"),
    ).select(
        "doc_key", "_blk", "corpus",
        F.array_join(F.transform("_ls", lambda x: x["text"]), "\n").alias("_t"),
        F.size("_ls").alias("_n"),
    )
    docs = blocks.groupBy("doc_key").agg(
        F.array_sort(F.collect_list(F.struct("_blk", "_t"))).alias("_bs"),
        F.sum("_n").cast("long").alias("n_lines"),
        F.min("corpus").alias("corpus"),
    ).select("doc_key", "corpus", "n_lines", F.array_join(F.transform("_bs", lambda x: x["_t"]), "\n").alias("text"))
    lang_counts = lines.where(F.col("lang").isNotNull()).groupBy("doc_key", "lang").agg(F.count(F.lit(1)).alias("_c"))
    w = Window.partitionBy("doc_key").orderBy(F.col("_c").desc(), F.col("lang").asc())
    top_lang = lang_counts.withColumn("_r", F.row_number().over(w)).where("_r = 1").select("doc_key", "lang")
    return docs.join(top_lang, "doc_key", "left").select("doc_key", "corpus", "lang", "n_lines", "text")


def tokenize(spark: SparkSession, tables_dir: str, lower: bool = True) -> DataFrame:
    """doc_key, pos, word: every token of every document in order."""
    return C.tokenized(_lines(spark, tables_dir), lower)


def build_vocab(spark: SparkSession, tables_dir: str, min_count: int = 5, corpus: str | None = None) -> DataFrame:
    """word_id, word, count of the words seen at least min_count times."""
    return _vocab(spark, tables_dir, min_count, corpus)[1]


def encode_tokens(spark: SparkSession, tables_dir: str, min_count: int = 5, corpus: str | None = None) -> DataFrame:
    """doc_key, pos, src_pos, word_id: in-vocabulary tokens with gap-free positions."""
    return _encoded(spark, tables_dir, min_count, corpus)[2].select("doc_key", "pos", "src_pos", "word_id")


def prepare_training_corpus(
    spark: SparkSession, tables_dir: str, min_count: int = 5, lower: bool = True, corpus: str | None = None,
    out_dir: str | None = None,
) -> DataFrame:
    """Write the vocabulary (with the tokenizer settings) and the id sequences; return the sequences."""
    out = out_dir or scratch_path(spark, "prepared")
    _, vocab, enc = _encoded(spark, tables_dir, min_count, corpus, lower, with_words=True)
    vocab.withColumn("lower", F.lit(lower)).withColumn("tokenizer", F.lit("whitespace_split")).write.mode(
        "overwrite"
    ).parquet(out + "/vocab")
    enc.select("doc_key", "pos", "src_pos", "word_id", "word").write.mode("overwrite").parquet(out + "/sequences")
    return spark.read.parquet(out + "/sequences")


def keep_probabilities(
    spark: SparkSession, tables_dir: str, min_count: int = 5, corpus: str | None = None, subsample_t: float = 1e-5
) -> DataFrame:
    """word_id, word, count, freq, keep_prob of frequent-word subsampling."""
    return S.keep_probabilities(_vocab(spark, tables_dir, min_count, corpus)[1], subsample_t)


def subsample_tokens(
    spark: SparkSession, tables_dir: str, min_count: int = 5, corpus: str | None = None,
    subsample_t: float = 1e-5, seed: int = 42,
) -> DataFrame:
    """doc_key, pos, src_pos, word_id of the tokens kept by subsampling, renumbered."""
    _, vocab, enc = _encoded(spark, tables_dir, min_count, corpus)
    return S.subsample(enc, vocab, subsample_t, seed).select("doc_key", "pos", "src_pos", "word_id")


def sample_window_sizes(
    spark: SparkSession, tables_dir: str, min_count: int = 5, corpus: str | None = None,
    window_size: int = 5, seed: int = 42,
) -> DataFrame:
    """doc_key, pos, radius uniform in 1..window_size."""
    enc = _encoded(spark, tables_dir, min_count, corpus)[2]
    return enc.select("doc_key", "pos", S.window_radius(seed, window_size).alias("radius"))


def skipgram_pairs(
    spark: SparkSession, tables_dir: str, min_count: int = 5, corpus: str | None = None, window_size: int = 5
) -> DataFrame:
    """doc_key, pos, offset, center_id, context_id for a fixed window within documents."""
    enc = _encoded(spark, tables_dir, min_count, corpus)[2]
    return P.window_pairs(enc, window_size)


def dynamic_skipgram_pairs(
    spark: SparkSession, tables_dir: str, min_count: int = 5, corpus: str | None = None,
    window_size: int = 5, seed: int = 42,
) -> DataFrame:
    """Skip-gram pairs where each center keeps offsets up to its own random radius."""
    enc = _encoded(spark, tables_dir, min_count, corpus)[2]
    enc = enc.withColumn("radius", S.window_radius(seed, window_size))
    return P.window_pairs(enc, window_size, radius_col="radius")


def _doc_kept(enc: DataFrame) -> DataFrame:
    return C.doc_sizes(enc)


def count_pairs(
    spark: SparkSession, tables_dir: str, min_count: int = 5, corpus: str | None = None, window_size: int = 5
) -> DataFrame:
    """doc_key, tokens, pairs: the fixed-window pair count of each document in closed form."""
    enc = _encoded(spark, tables_dir, min_count, corpus)[2]
    docs = _doc_kept(enc)
    return docs.select("doc_key", F.col("n").cast("long").alias("tokens"),
                       P.pair_count_closed_form(F.col("n"), window_size).alias("pairs"))


def corpus_sequence_pairs(
    spark: SparkSession, tables_dir: str, min_count: int = 5, corpus: str | None = None, window_size: int = 5
) -> DataFrame:
    """gpos, offset, center_id, context_id over all documents joined in doc_key order."""
    enc = _encoded(spark, tables_dir, min_count, corpus)[2]
    starts = C.doc_order_starts(_doc_kept(enc), ["n"])
    seq = enc.join(starts, "doc_key").select(
        (F.col("start_n") + F.col("pos")).alias("gpos"), "word_id"
    )
    pairs = P.window_pairs(seq, window_size, seq_cols=(), pos_col="gpos")
    return pairs.select(F.col("pos").alias("gpos"), "offset", "center_id", "context_id")


def noise_distribution(
    spark: SparkSession, tables_dir: str, min_count: int = 5, corpus: str | None = None, power: float = 0.75
) -> DataFrame:
    """word_id, prob: count^power normalised to sum to 1."""
    return S.noise_weights(_vocab(spark, tables_dir, min_count, corpus)[1], power).select("word_id", "prob")


def noise_cdf(
    spark: SparkSession, tables_dir: str, min_count: int = 5, corpus: str | None = None, power: float = 0.75
) -> DataFrame:
    """word_id, cdf: the running negative-sampling probability, ending at exactly 1."""
    return S.noise_cdf(_vocab(spark, tables_dir, min_count, corpus)[1], power)


def sample_noise_words(
    spark: SparkSession, tables_dir: str, min_count: int = 5, corpus: str | None = None,
    k: int = 5, seed: int = 42, power: float = 0.75,
) -> DataFrame:
    """word_id, slot, noise_id: k noise draws per vocabulary word, never the word itself."""
    vocab = _vocab(spark, tables_dir, min_count, corpus)[1]
    return S.sample_noise_words(vocab, k, seed, power)


def sample_negatives(
    spark: SparkSession, tables_dir: str, min_count: int = 5, corpus: str | None = None,
    window_size: int = 5, num_negatives: int = 5, seed: int = 42, power: float = 0.75,
) -> DataFrame:
    """Fixed-window pairs with negative_ids: num_negatives draws, never the pair's context."""
    _, vocab, enc = _encoded(spark, tables_dir, min_count, corpus)
    pairs = P.window_pairs(enc, window_size)
    return S.sample_negatives(pairs, vocab, num_negatives, seed, power)


def assign_batches(
    spark: SparkSession, tables_dir: str, min_count: int = 5, corpus: str | None = None,
    window_size: int = 5, batch_size: int = 448,
) -> DataFrame:
    """Pairs cut into consecutive batches in the fixed order |offset|, left first, doc_key, pos."""
    enc = C.stored(_encoded(spark, tables_dir, min_count, corpus)[2], "encoded")
    b = S.assign_window_batches(P.window_pairs(enc, window_size), C.doc_sizes(enc), window_size, batch_size)
    return b.select("doc_key", "pos", "offset", "batch_id", "center_id", "context_id")


def shuffle_batches(
    spark: SparkSession, tables_dir: str, min_count: int = 5, corpus: str | None = None,
    window_size: int = 5, batch_size: int = 448, seed: int = 42, epoch: int = 1,
) -> DataFrame:
    """Pairs of an epoch in a repeatable uniform random order, cut into batches."""
    enc = C.stored(_encoded(spark, tables_dir, min_count, corpus)[2], "encoded")
    b = S.shuffle_window_batches(P.window_pairs(enc, window_size), C.doc_sizes(enc), window_size, batch_size, seed, epoch)
    return b.select("doc_key", "pos", "offset", "batch_id", "center_id", "context_id")


def init_embeddings(
    spark: SparkSession, tables_dir: str, min_count: int = 5, corpus: str | None = None,
    embed_dim: int = 32, init_range_scale: float = 0.5, seed: int = 42,
) -> DataFrame:
    """word_id, word, w_in, w_out: starting matrices uniform in +-scale/dim."""
    vocab = _vocab(spark, tables_dir, min_count, corpus)[1]
    return S.init_embeddings(vocab, embed_dim, init_range_scale, seed)


def epoch_pair_counts(
    enc: DataFrame, vocab: DataFrame, window_size: int, dynamic_window: bool, subsample_t: float,
    epochs: int, seed: int,
) -> DataFrame:
    """epoch, pairs: each epoch's pair count after its own subsampling and radius draws.

    Counting needs the number of tokens that each line keeps, and no token itself: positions
    follow from the numbers, and radii from the positions.
    """
    spark = enc.sparkSession
    ep = spark.range(1, epochs + 1).select(F.col("id").cast("int").alias("epoch"))
    # The epoch list is bounded by the configured number of epochs.
    crossed = enc.crossJoin(F.broadcast(ep))
    kept = S.surviving(crossed, vocab, subsample_t, seed, F.col("epoch"))
    lines = C.stored(kept.groupBy("epoch", "line_id", "doc_key", "line_no").agg(F.count(F.lit(1)).alias("n")), "kept-lines")
    docs = lines.groupBy("epoch", "doc_key").agg(F.sum("n").alias("n"))
    if dynamic_window:
        radius = lambda pos: F.least(S.window_radius(seed, window_size, F.col("epoch"), ("doc_key", pos)), F.lit(window_size)).cast("long")
        # A center has its radius of contexts after it, unless the document ends before.
        pos = F.explode(F.sequence("before_n", F.col("before_n") + F.col("n") - 1)).alias("pos")
        centers = C.line_starts(lines, ["n"], ("epoch",)).select("epoch", "doc_key", pos)
        inside = centers.select("epoch", (F.least(radius(F.col("pos")), "pos") + radius(F.col("pos"))).alias("_p"))
        left = F.explode(F.sequence(F.lit(0).cast("long"), F.least(F.col("n"), F.lit(max(window_size, 1))) - 1)).alias("left")
        ends = docs.select("epoch", "doc_key", "n", left)
        missing = ends.select("epoch", (-F.greatest(radius(F.col("n") - 1 - F.col("left")) - F.col("left"), F.lit(0))).alias("_p"))
        counts = inside.unionByName(missing).groupBy("epoch").agg(F.sum("_p").alias("pairs"))
    else:
        counts = docs.groupBy("epoch").agg(F.sum(P.pair_count_closed_form(F.col("n"), window_size)).alias("pairs"))
    return ep.join(counts, "epoch", "left").select("epoch", F.coalesce("pairs", F.lit(0)).cast("long").alias("pairs"))


def plan_epochs(
    spark: SparkSession, tables_dir: str, min_count: int = 5, corpus: str | None = None,
    window_size: int = 5, dynamic_window: bool = True, subsample_t: float = 1e-5, epochs: int = 5, seed: int = 42,
) -> DataFrame:
    """epoch, pairs, start, total_after: per-epoch pair counts and their running offsets."""
    _, vocab, enc = _encoded(spark, tables_dir, min_count, corpus)
    counts = epoch_pair_counts(enc, vocab, window_size, dynamic_window, subsample_t, epochs, seed)
    w = Window.orderBy("epoch")  # one row per epoch
    return counts.select(
        "epoch", "pairs",
        F.coalesce(F.sum("pairs").over(w.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).cast("long").alias("start"),
        F.sum("pairs").over(w.rowsBetween(Window.unboundedPreceding, 0)).cast("long").alias("total_after"),
    )


def top_context_words(
    spark: SparkSession, tables_dir: str, min_count: int = 5, corpus: str | None = None,
    window_size: int = 5, top_words: int = 20, top_contexts: int = 5,
) -> DataFrame:
    """The five most common context words of each of the twenty most frequent words."""
    _, vocab, enc = _encoded(spark, tables_dir, min_count, corpus)
    pairs = P.window_pairs(enc, window_size, center_filter=F.col("center_id") < top_words)
    counts = pairs.groupBy("center_id", "context_id").agg(F.count(F.lit(1)).alias("pairs"))
    w = Window.partitionBy("center_id").orderBy(F.col("pairs").desc(), F.col("context_id").asc())
    top = counts.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= top_contexts)
    words = vocab.where(F.col("word_id") < top_words).select("word_id", "word")
    cw = vocab.select(F.col("word_id").alias("context_id"), F.col("word").alias("context"))
    return top.join(words.withColumnRenamed("word_id", "center_id").withColumnRenamed("word", "center"), "center_id").join(
        cw, "context_id"
    ).select("center_id", "center", F.col("rank").cast("int"), "context_id", "context", F.col("pairs").cast("long"))


def cooccurrence_counts(
    spark: SparkSession, tables_dir: str, min_count: int = 5, corpus: str | None = None, window_size: int = 5
) -> DataFrame:
    """center_id, context_id, pairs: ordered co-occurrence counts within the window."""
    return count_cooccurrences(_encoded(spark, tables_dir, min_count, corpus)[2], window_size)


def count_cooccurrences(enc: DataFrame, window_size: int) -> DataFrame:
    """center_id, context_id, pairs of encoded documents.

    Two tokens of a fixed window are each other's context. So only the contexts after a center
    are listed and counted, by unordered pair of words, and the counts hold for both orders.
    """
    ahead = P.window_pairs(enc, window_size, ahead_only=True)
    a, b, n = F.col("_a"), F.col("_b"), F.col("_n")
    words = F.least("center_id", "context_id").alias("_a"), F.greatest("center_id", "context_id").alias("_b")
    counts = ahead.groupBy(*words).agg(F.count(F.lit(1)).alias("_n"))
    row = lambda center, context, pairs: F.struct(center.alias("center_id"), context.alias("context_id"), pairs.alias("pairs"))
    return counts.select(F.inline(F.when(a == b, F.array(row(a, b, 2 * n))).otherwise(F.array(row(a, b, n), row(b, a, n)))))


def pair_count_by_distance(
    spark: SparkSession, tables_dir: str, min_count: int = 5, corpus: str | None = None, window_size: int = 5
) -> DataFrame:
    """distance, pairs = 2 * sum over documents of max(0, n - distance)."""
    enc = _encoded(spark, tables_dir, min_count, corpus)[2]
    docs = _doc_kept(enc)
    if window_size < 1:
        return spark.createDataFrame([], "distance int, pairs bigint")
    dist = spark.range(1, window_size + 1).select(F.col("id").cast("int").alias("distance"))
    per = docs.crossJoin(F.broadcast(dist)).groupBy("distance").agg(
        F.sum(2 * F.greatest(F.col("n") - F.col("distance"), F.lit(0))).alias("pairs")
    )
    return dist.join(per, "distance", "left").select("distance", F.coalesce("pairs", F.lit(0)).cast("long").alias("pairs"))


def document_stats(
    spark: SparkSession, tables_dir: str, min_count: int = 5, corpus: str | None = None, window_size: int = 5
) -> DataFrame:
    """Per document: lines, tokens, distinct words, in- and out-of-vocabulary tokens, pairs."""
    lines, vocab, enc = _encoded(spark, tables_dir, min_count, corpus)
    per_doc = lines.groupBy("doc_key").agg(
        F.count_if("has_text").alias("lines"),
        F.sum("n_tokens").cast("long").alias("tokens"),
    )
    distinct = C.token_rows(lines).select("doc_key", "word").distinct().groupBy("doc_key").agg(
        F.count(F.lit(1)).alias("distinct_words")
    )
    kept = _doc_kept(enc)
    j = per_doc.join(distinct, "doc_key", "left").join(kept, "doc_key", "left")
    n = F.coalesce(F.col("n"), F.lit(0)).cast("long")
    return j.select(
        "doc_key", "lines", "tokens", F.coalesce("distinct_words", F.lit(0)).cast("long").alias("distinct_words"),
        n.alias("in_vocab"), (F.col("tokens") - n).alias("oov"), P.pair_count_closed_form(n, window_size).alias("pairs"),
    )


def vocab_coverage_by_corpus(spark: SparkSession, tables_dir: str, min_count: int = 5) -> DataFrame:
    """Per corpus: tokens, in-vocabulary tokens, coverage, distinct words and distinct in-vocabulary words."""
    _, vocab = _vocab(spark, tables_dir, min_count)
    lines = _lines(spark, tables_dir, columns=("corpus", "text"))
    toks = C.with_tokens(lines).select("corpus", F.explode("tokens").alias("word"))
    per_word = toks.groupBy("corpus", "word").agg(F.count(F.lit(1)).alias("c"))
    j = per_word.join(vocab.select("word", F.lit(1).alias("_in")), "word", "left")
    agg = j.groupBy("corpus").agg(
        F.sum("c").cast("long").alias("tokens"),
        F.sum(F.when(F.col("_in").isNotNull(), F.col("c")).otherwise(0)).cast("long").alias("in_vocab"),
        F.count(F.lit(1)).cast("long").alias("distinct_words"),
        F.count("_in").cast("long").alias("distinct_in_vocab"),
    )
    all_corpora = lines.select("corpus").distinct()
    out = all_corpora.join(agg, "corpus", "left")
    return out.select(
        "corpus", F.coalesce("tokens", F.lit(0)).cast("long").alias("tokens"),
        F.coalesce("in_vocab", F.lit(0)).cast("long").alias("in_vocab"),
        F.when(F.coalesce("tokens", F.lit(0)) > 0, F.col("in_vocab") / F.col("tokens")).alias("coverage"),
        F.coalesce("distinct_words", F.lit(0)).cast("long").alias("distinct_words"),
        F.coalesce("distinct_in_vocab", F.lit(0)).cast("long").alias("distinct_in_vocab"),
    )


def expected_kept_tokens(
    spark: SparkSession, tables_dir: str, min_count: int = 5, corpus: str | None = None,
    thresholds: tuple[float, ...] = (1e-5, 1e-3),
) -> DataFrame:
    """subsample_t, vocab_tokens, expected_kept = sum of count * keep_prob for each threshold."""
    vocab = materialize(_vocab(spark, tables_dir, min_count, corpus)[1])
    parts = []
    for t in thresholds:
        kp = S.keep_probabilities(vocab, t)
        parts.append(kp.agg(F.sum("count").cast("long").alias("vocab_tokens"),
                            F.sum(F.col("count") * F.col("keep_prob")).alias("expected_kept"))
                     .select(F.lit(float(t)).alias("subsample_t"), "vocab_tokens", "expected_kept"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def word_counts_by_lang(spark: SparkSession, tables_dir: str) -> DataFrame:
    """lang, word, count of every token by its line's language (NULL is its own group)."""
    lines = _lines(spark, tables_dir, columns=("lang", "text"))
    toks = lines.select("lang", F.explode(token_array("text")).alias("word"))
    return toks.groupBy("lang", "word").agg(F.count(F.lit(1)).cast("long").alias("count"))


def approx_vocab_size(spark: SparkSession, tables_dir: str, lg_config_k: int = 16) -> DataFrame:
    """corpus, distinct_words estimated with HLL sketches; the NULL row merges all corpora's sketches.

    A corpus without any word has 0.
    """
    lines = _lines(spark, tables_dir, columns=("corpus", "text"))
    toks = lines.select("corpus", F.explode_outer(token_array("text")).alias("word"))
    per = toks.groupBy("corpus").agg(F.hll_sketch_agg("word", lg_config_k).alias("_sk"))
    per = materialize(per)
    overall = per.agg(F.hll_union_agg("_sk").alias("_sk")).select(F.lit(None).cast("string").alias("corpus"), "_sk")
    both = per.unionByName(overall)
    return both.select("corpus", F.hll_sketch_estimate("_sk").cast("long").alias("distinct_words"))


# Words that a sketch of frequent ones keeps track of.
SKETCH_ITEMS = 20_000


def approx_frequent_words(spark: SparkSession, tables_dir: str, top: int = 100) -> DataFrame:
    """rank, word, count of the most frequent tokens, estimated in one pass.

    Each task keeps a sketch of ``SKETCH_ITEMS`` frequent words, and only the sketches are
    merged, so no list of all distinct words is shuffled. With N tokens an estimate is
    less than N / 1000 off.
    """
    lines = _lines(spark, tables_dir, columns=("text",))
    toks = lines.select(F.explode(token_array("text")).alias("word"))
    best = toks.agg(F.expr(f"approx_top_k(word, {top}, {SKETCH_ITEMS})").alias("top")).select(F.inline("top")).withColumnRenamed("item", "word")
    w = Window.orderBy(F.col("count").desc(), F.col("word").asc())  # at most `top` rows
    return best.select(F.row_number().over(w).cast("int").alias("rank"), "word", F.col("count").cast("long"))


def doc_length_quantiles(
    spark: SparkSession, tables_dir: str, quantiles: tuple[float, ...] = (0.5, 0.9, 0.99), accuracy: int = 10000
) -> DataFrame:
    """q, tokens: approximate quantiles of document length in tokens, and the exact maximum at q = 1."""
    with_tok = C.with_tokens(_lines(spark, tables_dir))
    docs = with_tok.groupBy("doc_key").agg(F.sum("n_tokens").alias("n")).where(F.col("n") > 0)
    agg = docs.agg(F.percentile_approx("n", list(quantiles), accuracy).alias("_q"), F.max("n").alias("_max"))
    qs = list(quantiles) + [1.0]
    vals = F.array(*[F.col("_q")[i] for i in range(len(quantiles))], F.col("_max"))
    return agg.select(F.explode(F.arrays_zip(F.array(*[F.lit(float(q)) for q in qs]).alias("q"), vals.alias("tokens"))).alias("r")).select(
        F.col("r.q").alias("q"), F.col("r.tokens").cast("long").alias("tokens")
    )


MERGE_CUT = "2026-04-01 00:00:00"


def merge_word_counts(
    spark: SparkSession, tables_dir: str, cut: str = MERGE_CUT, out_dir: str | None = None
) -> DataFrame:
    """word, count, first_seen, last_seen after an upsert of newer lines into an older count table.

    Lines ingested before ``cut`` (UTC) build the table, lines at or after it are merged
    into it; the result equals a full recount whatever the cut.
    """
    from ..sources.count_table import merge_lines

    out = out_dir or scratch_path(spark, "word-counts")
    lines = read_table(spark, tables_dir, "text_lines")
    cut_ts = F.to_timestamp(F.lit(cut + "Z"), "yyyy-MM-dd HH:mm:ssX")
    merge_lines(spark, out, lines.where(F.col("ingested_at") < cut_ts))
    return merge_lines(spark, out, lines.where(F.col("ingested_at") >= cut_ts))
