"""Reading stored run configurations: defaults, numbers as strings, broken JSON."""

from __future__ import annotations

from wordloom.sources.runs import CONFIG_DEFAULTS, parse_configs


def test_parse_configs(spark):
    rows = [
        (1, '{"min_count": "7", "lr": "0.5", "embed_dim": 16, "dynamic_window": false, "notes": "x"}'),
        (2, '{"epochs": 0, "batch_size": -1, "seed": 12345678901}'),
        (3, '{"min_count": 5, "window_si'),  # made up for the test: cut off mid-text
        (4, None),
        (5, "[1, 2]"),
        (6, '{"min_count": "abc", "cosine_eps": 1e-9}'),
    ]
    runs = spark.createDataFrame(rows, "run_id long, config_json string")
    got = {r.run_id: r for r in parse_configs(runs).collect()}
    assert got[1].parsed and got[1].min_count == 7 and got[1].lr == 0.5 and got[1].embed_dim == 16
    assert got[1].dynamic_window is False and got[1].window_size == CONFIG_DEFAULTS["window_size"]
    assert got[2].epochs == 0 and got[2].batch_size == -1 and got[2].seed == 12345678901
    for rid in (3, 4, 5):
        assert not got[rid].parsed
        assert got[rid].min_count == 5 and got[rid].embed_dim == 300 and got[rid].subsample_t == 1e-5
    assert got[6].parsed and got[6].min_count == 5 and got[6].cosine_eps == 1e-9
    assert got[4].data_path == "data/text8" and got[4].save_dir == "artifacts" and got[4].dynamic_window is True


def test_large_numbers_are_exact_or_defaults(spark):
    rows = [(1, '{"min_count": 3000000000, "seed": 9007199254740993}')]
    got = parse_configs(spark.createDataFrame(rows, "run_id bigint, config_json string")).first()
    assert (got.min_count, got.seed) == (5, 9007199254740993)
