"""Jobs over snapshots and logged examples against SQL run in DuckDB over the same tables."""

from __future__ import annotations

import os

import duckdb
import numpy as np
import pytest

from wordloom.plans import model_jobs as M

CASES = [
    ("model_summary", M.MODEL_SUMMARY_SQL, ["run_id", "epoch"]),
    ("checkpoint_health", M.CHECKPOINT_HEALTH_SQL, ["run_id", "epoch"]),
    ("snapshot_drift", M.SNAPSHOT_DRIFT_SQL, ["run_id", "epoch", "word_id"]),
    ("lr_schedule", M.LR_SCHEDULE_SQL, ["run_id", "batch_id"]),
    ("sgns_loss", M.SGNS_LOSS_SQL, ["run_id", "batch_id"]),
    ("epoch_loss_report", M.EPOCH_LOSS_REPORT_SQL, ["run_id"]),
]


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
@pytest.mark.parametrize("name,sql,keys", CASES, ids=[c[0] for c in CASES])
def test_job_matches_sql(spark, data_dir, scale, name, sql, keys):
    tables = os.path.join(data_dir, scale)
    con = duckdb.connect()
    for t in ("train_runs", "vector_rows", "sgns_examples"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables}/{t}.parquet')")
    want = con.execute(sql).fetchdf().sort_values(keys).reset_index(drop=True)
    got = getattr(M, name)(spark, tables).toPandas().sort_values(keys).reset_index(drop=True)
    assert len(want) == len(got)
    for c in got.columns:
        a, b = want[c], got[c]
        if a.dtype.kind == "f" or b.dtype.kind == "f":
            assert np.allclose(a.astype(float), b.astype(float), rtol=1e-9, atol=1e-12, equal_nan=True), c
        else:
            assert (a.astype(str).values == b.astype(str).values).all(), c
