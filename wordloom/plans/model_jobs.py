"""Jobs over training runs, saved snapshots and logged training examples.

A snapshot is the ``vector_rows`` of one run and epoch; a run's final snapshot is
its highest saved epoch. Logged examples start from the snapshot named by their
``base_epoch``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions import vectors as V
from ..operators import corpus as C
from ..operators import objective as O
from ..session import materialize, scratch_path
from ..sources import checkpoints as CK
from ..sources.runs import CONFIG_DEFAULTS, SOURCES, final_epochs, parse_configs, snapshot, source_vector
from ..sources.tables import read_table


def _runs(spark, tables_dir):
    return read_table(spark, tables_dir, "train_runs")


def _vectors(spark, tables_dir):
    return read_table(spark, tables_dir, "vector_rows")


def _examples(spark, tables_dir):
    return read_table(spark, tables_dir, "sgns_examples")


def _configs(spark, tables_dir):
    return parse_configs(_runs(spark, tables_dir))


def usable_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """run_id, final_epoch, words of runs whose final snapshot has both matrices and a parsed config."""
    vr = _vectors(spark, tables_dir)
    fin = final_epochs(vr)
    last = vr.join(fin.withColumnRenamed("final_epoch", "epoch"), ["run_id", "epoch"]).select("run_id", "w_out")
    health = last.groupBy("run_id").agg(F.count(F.lit(1)).alias("words"), F.count("w_out").alias("_outs"))
    ok = health.where(F.col("words") == F.col("_outs")).join(fin, "run_id")
    return ok.join(_configs(spark, tables_dir).where("parsed").select("run_id"), "run_id").select(
        "run_id", "final_epoch", "words"
    )


def default_run(spark: SparkSession, tables_dir: str) -> int:
    """The run a job uses when none is named: the lowest run_id with a usable final
    snapshot, else the lowest run_id with any snapshot (a single scalar reaches the driver)."""
    row = usable_runs(spark, tables_dir).agg(F.min("run_id")).first()
    if row is None or row[0] is None:
        row = _vectors(spark, tables_dir).agg(F.min("run_id")).first()
    if row is None or row[0] is None:
        raise ValueError("no run has a saved snapshot")
    return int(row[0])


def _run_eps(spark, tables_dir, run_id: int) -> float:
    row = _configs(spark, tables_dir).where(F.col("run_id") == run_id).select("cosine_eps").first()
    return float(row[0]) if row is not None else float(CONFIG_DEFAULTS["cosine_eps"])


def parse_run_configs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """run_id, parsed and every configuration field typed, defaults filled in."""
    return _configs(spark, tables_dir)


def model_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """run_id, epoch, words, dim, is_final for every saved snapshot."""
    vr = _vectors(spark, tables_dir)
    per = vr.groupBy("run_id", "epoch").agg(
        F.count(F.lit(1)).cast("long").alias("words"), F.max(F.size("w_in")).cast("int").alias("dim")
    )
    w = Window.partitionBy("run_id")  # one row per saved epoch of the run
    return per.select("run_id", "epoch", "words", "dim", (F.col("epoch") == F.max("epoch").over(w)).alias("is_final"))


def checkpoint_health(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per snapshot: rows, NaN rows, all-zero rows, NULL w_out rows, distinct dims, vector length spread."""
    vr = _vectors(spark, tables_dir)
    nan = V.has_nan("w_in") | F.coalesce(V.has_nan("w_out"), F.lit(False))
    n = V.norm("w_in")
    return vr.groupBy("run_id", "epoch").agg(
        F.count(F.lit(1)).cast("long").alias("words"),
        F.sum(F.when(nan, 1).otherwise(0)).cast("long").alias("nan_rows"),
        F.sum(F.when(V.is_zero("w_in"), 1).otherwise(0)).cast("long").alias("zero_rows"),
        F.sum(F.when(F.col("w_out").isNull(), 1).otherwise(0)).cast("long").alias("null_out"),
        F.countDistinct(F.size("w_in")).cast("int").alias("dims"),
        F.avg(F.when(~nan, n)).alias("mean_norm"),
        F.max(F.when(~nan, n)).alias("max_norm"),
    )


def snapshot_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per run, consecutive saved epochs and word: cosine and Euclidean shift of w_in."""
    vr = _vectors(spark, tables_dir)
    cur = vr.select("run_id", "epoch", "word_id", "word", F.col("w_in").alias("a"))
    prev = vr.select("run_id", (F.col("epoch") + 1).alias("epoch"), "word_id", F.col("w_in").alias("b"))
    eps = _configs(spark, tables_dir).select("run_id", F.col("cosine_eps").alias("_eps"))
    j = cur.join(prev, ["run_id", "epoch", "word_id"]).join(eps, "run_id", "left")
    e = F.coalesce(F.col("_eps"), F.lit(CONFIG_DEFAULTS["cosine_eps"]))
    return j.select(
        "run_id", "epoch", "word_id", "word", V.cosine("b", "a", e).alias("cosine"), V.norm(V.sub("a", "b")).alias("shift")
    )


def select_embeddings(
    spark: SparkSession, tables_dir: str, run_id: int | None = None, epoch: int | None = None, source: str = "input"
) -> DataFrame:
    """word_id, word, vector: the snapshot's input, output or averaged vectors."""
    vec = source_vector(source)
    rid = default_run(spark, tables_dir) if run_id is None else run_id
    return snapshot(_vectors(spark, tables_dir), rid, epoch).select("word_id", "word", vec.alias("vector"))


def load_checkpoint(spark: SparkSession, tables_dir: str, run_id: int | None = None, epoch: int | None = None) -> DataFrame:
    """word_id, word, w_in, w_out, cosine_eps of a snapshot; fails when weights or config are missing."""
    rid = default_run(spark, tables_dir) if run_id is None else run_id
    snap = snapshot(_vectors(spark, tables_dir), rid, epoch)
    stats = snap.agg(F.count(F.lit(1)), F.count("w_out")).first()
    if stats[0] == 0:
        raise FileNotFoundError(f"run {rid} has no snapshot for epoch {epoch}")
    if stats[1] != stats[0]:
        raise FileNotFoundError(f"run {rid}: output weights are missing")
    cfg = _configs(spark, tables_dir).where(F.col("run_id") == rid).select("parsed", "cosine_eps").first()
    if cfg is None or not cfg[0]:
        raise FileNotFoundError(f"run {rid}: configuration is missing")
    return snap.select("word_id", "word", "w_in", "w_out", F.lit(float(cfg[1])).alias("cosine_eps"))


def export_vectors_tsv(
    spark: SparkSession, tables_dir: str, run_id: int | None = None, epoch: int | None = None,
    source: str = "input", out_dir: str | None = None,
) -> DataFrame:
    """word_id, line; also writes the lines as text files in word_id order."""
    emb = select_embeddings(spark, tables_dir, run_id, epoch, source)
    CK.export_tsv(emb, out_dir or scratch_path(spark, "export"))
    return CK.tsv_lines(emb)


def _config_text(spark, tables_dir, run_id):
    row = _runs(spark, tables_dir).where(F.col("run_id") == run_id).select("config_json").first()
    return None if row is None else row[0]


def save_model(spark: SparkSession, tables_dir: str, run_id: int | None = None, out_dir: str | None = None) -> DataFrame:
    """Save the run's final snapshot as a checkpoint and return it read back with its config text."""
    rid = default_run(spark, tables_dir) if run_id is None else run_id
    path = out_dir or scratch_path(spark, f"model-{rid}")
    CK.save_model(snapshot(_vectors(spark, tables_dir), rid), path, _config_text(spark, tables_dir, rid))
    model, config = CK.load_model(spark, path)
    return model.crossJoin(F.broadcast(config.select("config_json").limit(1)))


def save_epoch_snapshots(
    spark: SparkSession, tables_dir: str, run_id: int | None = None, out_dir: str | None = None
) -> DataFrame:
    """Write each saved epoch of a run as its own snapshot; return them all read back."""
    rid = default_run(spark, tables_dir) if run_id is None else run_id
    path = out_dir or scratch_path(spark, f"snapshots-{rid}")
    rows = _vectors(spark, tables_dir).where(F.col("run_id") == rid)
    CK.save_snapshots(rows, path, _config_text(spark, tables_dir, rid))
    return CK.load_snapshots(spark, path).select("epoch", "word_id", "word", "w_in", "w_out")


def decode_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """example_id, center_word, context_word, negative_words from the run's base snapshot."""
    ex = _examples(spark, tables_dir)
    words = _vectors(spark, tables_dir).select("run_id", F.col("epoch").alias("base_epoch"), "word_id", "word")
    cw = words.select("run_id", "base_epoch", F.col("word_id").alias("center_id"), F.col("word").alias("center_word"))
    xw = words.select("run_id", "base_epoch", F.col("word_id").alias("context_id"), F.col("word").alias("context_word"))
    base = ex.join(cw, ["run_id", "base_epoch", "center_id"], "left").join(xw, ["run_id", "base_epoch", "context_id"], "left")
    negs = ex.select("example_id", "run_id", "base_epoch", F.posexplode("negative_ids").alias("_k", "word_id"))
    negs = negs.join(words, ["run_id", "base_epoch", "word_id"], "left").groupBy("example_id").agg(
        F.array_sort(F.collect_list(F.struct("_k", "word"))).alias("_n")
    )
    return base.join(negs, "example_id", "left").select(
        "example_id", "center_word", "context_word",
        F.coalesce(F.transform("_n", lambda x: x["word"]), F.array().cast("array<string>")).alias("negative_words"),
    )


def _scored(spark, tables_dir, examples=None):
    ex = _examples(spark, tables_dir) if examples is None else examples
    return O.scored_targets(ex, O.snapshot_weights(_vectors(spark, tables_dir)))


def score_examples(spark: SparkSession, tables_dir: str) -> DataFrame:
    """example_id, pos_score, neg_scores, pos_prob, neg_probs at the starting weights."""
    return O.score_examples(_scored(spark, tables_dir))


def sgns_loss(spark: SparkSession, tables_dir: str) -> DataFrame:
    """run_id, batch_id, examples, loss: the mean example loss of every logged batch."""
    return O.batch_losses(_scored(spark, tables_dir))


def sgns_gradients(spark: SparkSession, tables_dir: str) -> DataFrame:
    """run_id, batch_id, side, word_id, grad of each batch's summed loss."""
    return O.gradients(_scored(spark, tables_dir))


def lr_schedule(spark: SparkSession, tables_dir: str) -> DataFrame:
    """run_id, batch_id, examples, done, rate of every logged batch."""
    return O.batch_rates(_examples(spark, tables_dir), _configs(spark, tables_dir))


def _base_weights(spark, tables_dir, examples):
    base = examples.select("run_id", F.col("base_epoch").alias("epoch")).distinct()
    vr = _vectors(spark, tables_dir).join(base, ["run_id", "epoch"], "left_semi")
    return vr.select("run_id", "word_id", V.to_double("w_in").alias("w_in"), V.to_double("w_out").alias("w_out"))


def _rate_scaled(grads: DataFrame, rates: DataFrame) -> DataFrame:
    j = grads.join(rates.select("run_id", "batch_id", "rate"), ["run_id", "batch_id"])
    return j.select("run_id", "batch_id", "side", "word_id", V.scale("grad", -F.col("rate")).alias("grad"))


def train_step(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One SGD step of each run's batch 0 on its starting weights, with the loss from before it."""
    ex = _examples(spark, tables_dir)
    ex0 = ex.where(F.col("batch_id") == 0)
    scored = _scored(spark, tables_dir, ex0)
    rates = O.batch_rates(ex, _configs(spark, tables_dir)).where(F.col("batch_id") == 0)
    deltas = _rate_scaled(O.gradients(scored), rates)
    weights = _base_weights(spark, tables_dir, ex)
    stepped = O.apply_deltas(weights, deltas, ["run_id"])
    loss = O.batch_losses(scored).select("run_id", "loss")
    return stepped.join(loss, "run_id", "left").select("run_id", "word_id", "w_in", "w_out", "loss")


def apply_updates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every batch's rate-scaled gradient at the starting weights, summed by id and added at once."""
    ex = _examples(spark, tables_dir)
    scored = _scored(spark, tables_dir, ex)
    rates = O.batch_rates(ex, _configs(spark, tables_dir))
    contrib = O.contributions(scored).join(rates.select("run_id", "batch_id", "rate"), ["run_id", "batch_id"])
    scaled = contrib.select("run_id", "side", "word_id", V.scale("grad", -F.col("rate")).alias("grad"))
    deltas = O.sum_vectors(scaled, ["run_id", "side", "word_id"])
    weights = _base_weights(spark, tables_dir, ex)
    return O.apply_deltas(weights, deltas, ["run_id"]).select("run_id", "word_id", "w_in", "w_out")


def epoch_loss_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """run_id, batches, examples, avg_loss: the unweighted mean of batch losses (0.0 without examples)."""
    losses = O.batch_losses(_scored(spark, tables_dir))
    per = losses.groupBy("run_id").agg(
        F.count(F.lit(1)).cast("long").alias("batches"), F.sum("examples").cast("long").alias("examples"),
        F.avg("loss").alias("avg_loss"),
    )
    runs = _vectors(spark, tables_dir).select("run_id").distinct().unionByName(
        _examples(spark, tables_dir).select("run_id").distinct()
    ).distinct()
    return runs.join(per, "run_id", "left").select(
        "run_id", F.coalesce("batches", F.lit(0)).cast("long").alias("batches"),
        F.coalesce("examples", F.lit(0)).cast("long").alias("examples"),
        F.coalesce("avg_loss", F.lit(0.0)).alias("avg_loss"),
    )


def replay_batches(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Sequential SGD over every run's logged batches in batch_id order.

    Step ``s`` applies each run's ``s``-th batch to the weights the previous step left,
    for all runs at once, so the number of Spark jobs is the largest batch count of a
    run, not the sum. The weights are checkpointed after every step so the plan never
    grows. Each batch's loss from before its update is appended to
    ``<out_dir>/losses``. Returns the final weights.
    """
    out = out_dir or scratch_path(spark, "replay")
    ex = _examples(spark, tables_dir)
    steps = ex.select("run_id", "batch_id").distinct()
    steps = steps.withColumn("step", F.dense_rank().over(Window.partitionBy("run_id").orderBy("batch_id")) - 1)
    ex = materialize(ex.join(steps, ["run_id", "batch_id"]))
    rates = materialize(O.batch_rates(ex, _configs(spark, tables_dir)))
    n_steps = ex.agg(F.max("step")).first()[0]
    state = materialize(_base_weights(spark, tables_dir, ex))
    for s in range(0 if n_steps is None else int(n_steps) + 1):
        ex_s = ex.where(F.col("step") == s).drop("step")
        scored = O.scored_targets(ex_s, state).persist()
        O.batch_losses(scored).write.mode("append").parquet(os.path.join(out, "losses"))
        deltas = _rate_scaled(O.gradients(scored), rates)
        new_state = materialize(O.apply_deltas(state, deltas, ["run_id"]))
        scored.unpersist()
        state = new_state
    return state.select("run_id", "word_id", "w_in", "w_out")


def train_steps_exact(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """run_id, word_id, w_in, w_out after replaying all logged batches as sequential SGD steps.

    The loss of every batch before its update is written to ``<out_dir>/losses``.
    """
    return replay_batches(spark, tables_dir, out_dir)


# SQL (DuckDB dialect) stating the results of the jobs above, used to test them.
# Each reads the tables as views named after them.

_RUN_CONFIG_SQL = """
SELECT run_id,
  CASE WHEN json_valid(config_json) AND json_type(config_json) = 'OBJECT'
       THEN coalesce(TRY_CAST(json_extract_string(config_json, '$.{key}') AS DOUBLE), {default})
       ELSE {default} END AS {key}
FROM train_runs
"""

MODEL_SUMMARY_SQL = """
SELECT run_id, epoch, count(*) AS words, max(len(w_in)) AS dim,
       epoch = max(epoch) OVER (PARTITION BY run_id) AS is_final
FROM vector_rows GROUP BY run_id, epoch
"""

CHECKPOINT_HEALTH_SQL = """
WITH v AS (
  SELECT run_id, epoch, w_in, w_out,
         list_bool_or(list_transform(w_in, lambda x: isnan(x)))
           OR coalesce(list_bool_or(list_transform(w_out, lambda x: isnan(x))), false) AS has_nan,
         list_bool_and(list_transform(w_in, lambda x: x = 0)) AS is_zero,
         sqrt(list_dot_product(w_in::DOUBLE[], w_in::DOUBLE[])) AS norm
  FROM vector_rows)
SELECT run_id, epoch, count(*) AS words,
       count(*) FILTER (WHERE has_nan) AS nan_rows,
       count(*) FILTER (WHERE is_zero) AS zero_rows,
       count(*) FILTER (WHERE w_out IS NULL) AS null_out,
       count(DISTINCT len(w_in)) AS dims,
       avg(norm) FILTER (WHERE NOT has_nan) AS mean_norm,
       max(norm) FILTER (WHERE NOT has_nan) AS max_norm
FROM v GROUP BY run_id, epoch
"""

SNAPSHOT_DRIFT_SQL = """
WITH eps AS (""" + _RUN_CONFIG_SQL.format(key="cosine_eps", default="1e-12") + """)
SELECT cur.run_id, cur.epoch, cur.word_id, cur.word,
       list_dot_product(prev.w_in::DOUBLE[], cur.w_in::DOUBLE[])
         / greatest(sqrt(list_dot_product(prev.w_in::DOUBLE[], prev.w_in::DOUBLE[]))
                    * sqrt(list_dot_product(cur.w_in::DOUBLE[], cur.w_in::DOUBLE[])),
                    coalesce(eps.cosine_eps, 1e-12)) AS cosine,
       sqrt(list_sum(list_transform(list_zip(cur.w_in::DOUBLE[], prev.w_in::DOUBLE[]), lambda p: (p[1] - p[2]) ^ 2))) AS shift
FROM vector_rows cur
JOIN vector_rows prev ON prev.run_id = cur.run_id AND prev.epoch = cur.epoch - 1 AND prev.word_id = cur.word_id
LEFT JOIN eps ON eps.run_id = cur.run_id
"""

LR_SCHEDULE_SQL = """
WITH lr AS (""" + _RUN_CONFIG_SQL.format(key="lr", default="0.025") + """),
sizes AS (SELECT run_id, batch_id, count(*) AS examples FROM sgns_examples GROUP BY run_id, batch_id),
done AS (
  SELECT run_id, batch_id, examples,
         coalesce(sum(examples) OVER (PARTITION BY run_id ORDER BY batch_id
                                      ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS done,
         sum(examples) OVER (PARTITION BY run_id) AS total
  FROM sizes)
SELECT d.run_id, d.batch_id, d.examples, d.done,
       CASE WHEN coalesce(lr.lr, 0.025) <= 0 THEN 0.0
            ELSE greatest(coalesce(lr.lr, 0.025) * (1 - d.done / (d.total + 1.0)), coalesce(lr.lr, 0.025) * 1e-4)
       END AS rate
FROM done d LEFT JOIN lr ON lr.run_id = d.run_id
"""

_SCORED_SQL = """
WITH targets AS (
  -- one row per target: slot 0 is the context, slots 1..K the negatives
  SELECT example_id, run_id, base_epoch, batch_id, center_id, slot,
         CASE WHEN slot = 0 THEN context_id ELSE negative_ids[slot] END AS target_id
  FROM (SELECT *, unnest(range(0, len(negative_ids) + 1)) AS slot FROM sgns_examples)),
scored AS (
  SELECT t.*, list_dot_product(c.w_in::DOUBLE[], o.w_out::DOUBLE[]) AS score
  FROM targets t
  LEFT JOIN vector_rows c ON c.run_id = t.run_id AND c.epoch = t.base_epoch AND c.word_id = t.center_id
  LEFT JOIN vector_rows o ON o.run_id = t.run_id AND o.epoch = t.base_epoch AND o.word_id = t.target_id),
losses AS (
  SELECT run_id, batch_id, slot, score,
         CASE WHEN slot = 0 THEN -(least(score, 0) - ln(1 + exp(-abs(score))))
              ELSE -(least(-score, 0) - ln(1 + exp(-abs(score)))) END AS part
  FROM scored),
batches AS (
  SELECT run_id, batch_id, count(*) FILTER (WHERE slot = 0) AS examples,
         CASE WHEN count(*) FILTER (WHERE score IS NULL) > 0 THEN NULL
              ELSE sum(part) / count(*) FILTER (WHERE slot = 0) END AS loss
  FROM losses GROUP BY run_id, batch_id)
"""

SGNS_LOSS_SQL = _SCORED_SQL + "SELECT run_id, batch_id, examples, loss FROM batches"

EPOCH_LOSS_REPORT_SQL = _SCORED_SQL + """,
runs AS (SELECT run_id FROM vector_rows UNION SELECT run_id FROM sgns_examples)
SELECT r.run_id, coalesce(count(b.batch_id), 0) AS batches, coalesce(sum(b.examples), 0) AS examples,
       coalesce(avg(b.loss), 0.0) AS avg_loss
FROM runs r LEFT JOIN batches b ON b.run_id = r.run_id GROUP BY r.run_id
"""


def vocab_drift_between_runs(spark: SparkSession, tables_dir: str, run_a: int | None = None, run_b: int | None = None) -> DataFrame:
    """run_a, run_b, word, change, id_a, id_b, id_shift: words gained, lost or kept from one run's final model to another's.

    Without names the two lowest run ids with snapshots are compared.
    """
    rows = _vectors(spark, tables_dir)
    if run_a is None or run_b is None:
        runs = [r[0] for r in rows.select("run_id").distinct().orderBy("run_id").limit(2).collect()]
        if len(runs) < 2:
            raise ValueError("comparing runs needs two runs with snapshots")
        run_a, run_b = runs
    a, b = (snapshot(rows, run).groupBy("word").agg(F.min("word_id").alias(f"id_{x}")) for run, x in ((run_a, "a"), (run_b, "b")))
    change = F.when(F.col("id_a").isNull(), "gained").when(F.col("id_b").isNull(), "lost").otherwise("kept")
    return a.join(b, "word", "full").select(
        F.lit(run_a).cast("bigint").alias("run_a"), F.lit(run_b).cast("bigint").alias("run_b"), "word",
        change.alias("change"), "id_a", "id_b", (F.col("id_b") - F.col("id_a")).alias("id_shift"),
    )


# Bytes of word vectors that are broadcast to the documents that hold the words.
BROADCAST_VECTOR_BYTES = 64 << 20


def document_vectors(spark: SparkSession, tables_dir: str, run_id: int | None = None) -> DataFrame:
    """run_id, doc_key, tokens, known, vector: each document as the mean of its words' input vectors.

    ``known`` counts the tokens that have a usable vector; without any, ``vector`` is NULL.
    """
    rid = default_run(spark, tables_dir) if run_id is None else run_id
    lines = C.stored(C.with_tokens(C.clean_lines(read_table(spark, tables_dir, "text_lines"))).select("doc_key", "tokens", "n_tokens"), "tokens")
    words = snapshot(_vectors(spark, tables_dir), rid).where(~F.exists("w_in", lambda x: F.isnan(x))).select("word_id", "word", "w_in")
    dimension = words.agg(F.max(F.size("w_in"))).first()[0] or 1
    counts = lines.select("doc_key", F.explode("tokens").alias("word")).groupBy("doc_key", "word").agg(F.count("*").alias("n"))
    found = C.stored(C.look_up(counts, words, "word", BROADCAST_VECTOR_BYTES // (4 * dimension)), "known-words")
    sums = O.sum_vectors(found.select("doc_key", V.scale("w_in", F.col("n")).alias("total")), ["doc_key"], "total")
    known = found.groupBy("doc_key").agg(F.sum("n").alias("known")).join(sums, "doc_key")
    docs = lines.groupBy("doc_key").agg(F.sum("n_tokens").alias("tokens"))
    return docs.join(known, "doc_key", "left").select(
        F.lit(rid).cast("bigint").alias("run_id"), "doc_key", "tokens", F.coalesce("known", F.lit(0)).cast("bigint").alias("known"),
        V.scale("total", 1.0 / F.col("known")).alias("vector"),
    )
