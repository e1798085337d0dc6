"""Training runs, their stored configuration, and saved epoch snapshots."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions import vectors as V

# Training configuration keys with their defaults, in the stored order.
CONFIG_DEFAULTS = {
    "data_path": "data/text8",
    "min_count": 5,
    "window_size": 5,
    "embed_dim": 300,
    "batch_size": 448,
    "num_negatives": 5,
    "negative_sampling_power": 0.75,
    "subsample_t": 1e-5,
    "lr": 0.025,
    "epochs": 5,
    "seed": 42,
    "save_dir": "artifacts",
    "init_range_scale": 0.5,
    "cosine_eps": 1e-12,
    "dynamic_window": True,
}
CONFIG_TYPES = {
    "data_path": "string",
    "min_count": "int",
    "window_size": "int",
    "embed_dim": "int",
    "batch_size": "int",
    "num_negatives": "int",
    "negative_sampling_power": "double",
    "subsample_t": "double",
    "lr": "double",
    "epochs": "int",
    "seed": "bigint",
    "save_dir": "string",
    "init_range_scale": "double",
    "cosine_eps": "double",
    "dynamic_window": "boolean",
}
MIN_LR_RATIO = 1e-4


def _field(json_col: Column, key: str, valid: Column) -> Column:
    raw = F.get_json_object(json_col, f"$.{key}")
    kind = CONFIG_TYPES[key]
    default = CONFIG_DEFAULTS[key]
    if kind == "string":
        value = raw
    elif kind == "boolean":
        low = F.lower(F.trim(raw))
        value = F.when(low == "true", F.lit(True)).when(low == "false", F.lit(False))
    elif kind == "double":
        value = raw.try_cast("double")
    else:
        d = raw.try_cast("double")
        # Whole numbers are read as such first: a double would round large ones.
        value = F.coalesce(raw.try_cast(kind), F.when(d == F.floor(d), d.try_cast(kind)))
    return F.when(valid & value.isNotNull(), value).otherwise(F.lit(default)).cast(kind).alias(key)


def parse_configs(train_runs: DataFrame) -> DataFrame:
    """run_id, parsed, and the 15 typed configuration fields with defaults filled in."""
    cfg = F.col("config_json")
    valid = F.json_object_keys(cfg).isNotNull() & F.coalesce(F.trim(cfg).startswith("{"), F.lit(False))
    valid = F.coalesce(valid, F.lit(False))
    return train_runs.select(
        "run_id", valid.alias("parsed"), *[_field(cfg, k, valid) for k in CONFIG_DEFAULTS]
    )


def decayed_rate(lr: Column, done: Column, total: Column) -> Column:
    """max(lr * (1 - done / (total + 1)), lr * 1e-4); 0 when lr <= 0, the floor when total <= 0."""
    floor = lr * F.lit(MIN_LR_RATIO)
    progress = F.greatest(done.cast("double"), F.lit(0.0))
    rate = F.greatest(lr * (1.0 - progress / (total.cast("double") + 1.0)), floor)
    return F.when(lr <= 0, F.lit(0.0)).when(total <= 0, floor).otherwise(rate)


def final_epochs(vector_rows: DataFrame) -> DataFrame:
    """run_id, final_epoch: the highest saved epoch of every run with snapshots."""
    return vector_rows.groupBy("run_id").agg(F.max("epoch").alias("final_epoch"))


def snapshot(vector_rows: DataFrame, run_id: int, epoch: int | None = None) -> DataFrame:
    """The rows of one run's snapshot; ``epoch`` None means the highest saved epoch."""
    rows = vector_rows.where(F.col("run_id") == F.lit(run_id))
    if epoch is not None:
        return rows.where(F.col("epoch") == F.lit(epoch))
    last = rows.agg(F.max("epoch").alias("_e"))
    # A single-row side: broadcasting it is bounded.
    return rows.join(F.broadcast(last), F.col("epoch") == F.col("_e")).drop("_e")


SOURCES = ("input", "output", "average")


def source_vector(source: str) -> Column:
    """The embedding of a row for a source name; anything else is an error."""
    if source == "input":
        return F.col("w_in")
    if source == "output":
        return F.col("w_out")
    if source == "average":
        return V.average_float("w_in", "w_out")
    raise ValueError(f"unsupported embedding source: {source!r}")


def source_vector_col(source: Column) -> Column:
    """Per-row embedding for a source column (NULL for an unknown source)."""
    return (
        F.when(source == "input", F.col("w_in"))
        .when(source == "output", F.col("w_out"))
        .when(source == "average", V.average_float("w_in", "w_out"))
    )
