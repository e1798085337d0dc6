"""Training examples by epoch, document vectors and vocabulary changes, against plain versions."""

from __future__ import annotations

import os
from collections import Counter, defaultdict

import numpy as np

from wordloom.plans import corpus_jobs as CJ
from wordloom.plans import model_jobs as MJ
from wordloom.sources.tables import read_table


def test_document_vectors_are_plain_means(spark, data_dir):
    tables = os.path.join(data_dir, "sf0.001")
    got = MJ.document_vectors(spark, tables).collect()
    rows = read_table(spark, tables, "vector_rows").where(f"run_id = {got[0].run_id}").collect()
    vectors = {r.word: np.array(r.w_in, float) for r in rows if r.epoch == max(r.epoch for r in rows)}
    docs = defaultdict(list)
    for r in CJ.tokenize(spark, tables).collect():
        docs[r.doc_key].append(r.word)
    assert len(got) == read_table(spark, tables, "text_lines").select("doc_key").distinct().count()
    for r in got:
        known = [vectors[w] for w in docs[r.doc_key] if w in vectors and not np.isnan(vectors[w]).any()]
        assert (r.tokens, r.known) == (len(docs[r.doc_key]), len(known))
        assert r.vector is None if not known else np.allclose(r.vector, np.mean(known, axis=0))


def test_vocabulary_changes_turn_around(spark, data_dir):
    tables = os.path.join(data_dir, "sf0.001")
    there = MJ.vocab_drift_between_runs(spark, tables).collect()
    back = MJ.vocab_drift_between_runs(spark, tables, there[0].run_b, there[0].run_a).collect()
    turned = {"gained": "lost", "lost": "gained", "kept": "kept"}
    assert {(r.word, turned[r.change], r.id_b, r.id_a, None if r.id_shift is None else -r.id_shift) for r in there} == {
        (r.word, r.change, r.id_a, r.id_b, r.id_shift) for r in back
    }
    assert len(there) == len({r.word for r in there}) and all((r.id_shift is None) == (r.change != "kept") for r in there)
