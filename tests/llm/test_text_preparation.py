"""Text-preparation operators on small made-up rows, against brute force, round trips and held-out texts."""

from __future__ import annotations

import os
import random
import re
import tracemalloc
from pathlib import Path

import numpy as np
import pyarrow as pa

import corpus_pipeline
from wordloom.llm import decontamination, embedding_dedup, language_id, licenses, line_dedup, mixing, simhash_dedup
from wordloom.llm import suffix_tree_lm, token_counts, token_files

DOCS = "doc_id long, text string, source string, copy int"


def made_up(n, seed=1):
    """Texts of invented words, with NULL, blank and repeated ones."""
    draw = random.Random(seed)
    texts = [" ".join(draw.choice("ab cd ef gh Ij kl é ñu".split()) for _ in range(draw.randint(1, 60))) for _ in range(n)]
    return [None, "", " \n ", "#!", *texts, texts[0], texts[1].upper()]


def frame(spark, texts):
    return spark.createDataFrame([(k, t, None if k % 5 == 0 else f"s{k % 3}", 7) for k, t in enumerate(texts)], DOCS)


def words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def test_leaks_match_a_scan_of_all_windows(spark):
    texts = made_up(40)
    items = [(1, texts[6]), (2, " ".join(words(texts[9])[3:17])), (3, "cd ef gh"), (4, None), (5, "ñu")]
    bench = spark.createDataFrame(items, "item_id long, text string")
    got = {r.id: (r.n_words, r.n_hit, sorted(r["items"])) for r in decontamination.leak_report(frame(spark, texts), bench).collect()}
    for k, text in enumerate(texts):
        own, hit, found = words(text), set(), set()
        for item, passage in items:
            w = words(passage)
            size = min(10, len(w))
            for s in range(len(w) - size + 1 if w else 0):
                for p in range(len(own) - size + 1):
                    if own[p : p + size] == w[s : s + size]:
                        hit.update(range(p, p + size))
                        found.add(item)
        assert got[k] == (len(own), len(hit), sorted(found))
    clean = {r.doc_id for r in decontamination.without_leaks(frame(spark, texts), bench).collect()}
    assert clean == {k for k, v in got.items() if not v[1]}
    assert decontamination.leak_report(frame(spark, texts), bench.limit(0)).where("n_hit > 0").count() == 0


def test_fingerprint_groups_match_all_pairs(spark):
    texts = made_up(60)
    prints = [simhash_dedup.fingerprint(t, 4) & (1 << 64) - 1 for t in texts]
    group = list(range(len(texts)))
    for _ in texts:
        group = [min(group[j] for j, b in enumerate(prints) if (a ^ b).bit_count() <= 4) for a in prints]
    got = {r.doc_id: r.component_id for r in simhash_dedup.near_duplicates(frame(spark, texts)).collect()}
    assert got == dict(enumerate(group))


def test_vector_links_match_all_pairs(spark):
    draw = np.random.default_rng(3)
    v = draw.normal(size=(300, 8))
    v[100:200] = v[:100] + draw.normal(size=(100, 8)) * 0.2
    v[200:240] = v[0]
    rows = [(k, x.tolist()) for k, x in enumerate(v)] + [(900, None), (901, [0.0] * 8), (902, [float("nan")] * 8), (903, [None] * 8)]
    got = {r.vec_id: r for r in embedding_dedup.near_duplicates(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), shard_vectors=120).collect()}
    unit = v / np.linalg.norm(v, axis=1, keepdims=True)
    links = unit @ unit.T >= 0.95
    assert [got[k].n_links for k in range(300)] == (links.sum(axis=1) - 1).tolist()
    least = np.arange(300)
    for _ in range(300):
        least = np.where(links, least, 300).min(axis=1)
    assert [got[k].component_id for k in range(300)] == least.tolist()
    assert all((got[k].n_links, got[k].component_id) == (0, k) for k in (900, 901, 902, 903))


def test_audits_notice_a_poor_graph_without_links():
    draw = np.random.default_rng(4)
    v = draw.normal(size=(3000, 24)).astype(np.float32)
    v /= np.linalg.norm(v, axis=1, keepdims=True)
    layers, top = embedding_dedup.build_graph(v), int(np.random.default_rng(embedding_dedup.SEED).random(len(v)).argmin())
    # The first queries, which are compared with all vectors, link with nothing; the others do.
    queries = np.concatenate([draw.normal(size=(200, 24)), v[::3] + draw.normal(size=(1000, 24)) * 0.02]).astype(np.float32)
    queries /= np.linalg.norm(queries, axis=1, keepdims=True)
    expected = len(np.nonzero(queries @ v.T >= 0.95)[0])
    assert expected >= 1000
    for kept in (24, 3):
        rows, _ = embedding_dedup.linked(v, [*layers[:-1], layers[-1][:, :kept]], top, queries, 0.95)
        assert len(rows) >= 0.98 * expected


def test_memory_of_a_search_does_not_follow_the_number_of_vectors():
    draw = np.random.default_rng(5)
    v = draw.normal(size=(400, 16)).astype(np.float32)
    v /= np.linalg.norm(v, axis=1, keepdims=True)
    layers, top = embedding_dedup.build_graph(v), int(np.random.default_rng(embedding_dedup.SEED).random(len(v)).argmin())
    peaks = []
    for times in (5, 50):
        tracemalloc.start()
        assert (embedding_dedup.enter(v, layers, np.tile(v, (times, 1)), top).reshape(times, -1)[-1] == embedding_dedup.enter(v, layers, v, top)).all()
        peaks.append(tracemalloc.get_traced_memory()[1] - 4 * v.size * times)
        tracemalloc.stop()
    assert peaks[1] < 2 * peaks[0]


def test_token_files_give_every_id_back(spark, out_dir):
    ids = np.random.default_rng(1).choice([2, 255, 256, 50_000, 70_000, 2**32 - 1], 3000).astype(np.uint32)
    levels, bitmaps, ranks = token_files.pack(ids)
    assert (token_files.unpack(levels, bitmaps) == ids).all()
    assert [token_files.token_at(k, levels, bitmaps, ranks) for k in range(3000)] == ids.tolist()
    file = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    from tokenizers import Tokenizer

    lengths = [len(Tokenizer.from_file(file).encode(t or "", add_special_tokens=False).ids) for t in made_up(5)]
    docs = frame(spark, made_up(5))
    token_files.write_tokens(docs, out_dir + "/coded", file)
    got = token_files.token_index(spark, out_dir + "/coded").orderBy("doc_id").collect()
    assert [r.n_tokens for r in got] == [n + 1 for n in lengths]
    assert [r.start for r in got] == [sum(lengths[:k]) + k for k in range(len(lengths))]
    token_counts.write_flat(docs, out_dir + "/flat", file)
    counted = token_counts.count_tokens(spark, out_dir + "/flat", block_bytes=16).collect()
    assert sorted(r.n_tokens for r in counted) == sorted(lengths)


def test_prepared_token_files_keep_copies_apart(spark, data_dir):
    docs = spark.range(40).selectExpr("id doc_id", "concat('text ', id) text", "explode(sequence(1, 10)) copy")
    got = [r.doc_id for r in corpus_pipeline.write_token_files(spark, docs, data_dir).orderBy("start").collect()]
    assert sorted(got) == sorted([*range(40)] * 10)
    assert sum(a == b for a, b in zip(got, got[1:])) < 40


def test_words_encode_like_whole_texts():
    file = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    from tokenizers import Tokenizer

    draw = random.Random(2)
    parts = [" ", " ", "  ", "\n", "\t", "\v", "\xa0", "\u2003", "\x1c", "'s", "a", "B", "é", "1", ".", "!?", "<|endoftext|>", "漢"]
    texts = [None, *("".join(draw.choices(parts, k=draw.randint(0, 12))) for _ in range(5000))]
    tokenizer = Tokenizer.from_file(file)
    whole = [tokenizer.encode(t or "", add_special_tokens=False).ids for t in texts]
    assert [x.tolist() for x in token_files.Encoder(file)(pa.array(texts))] == whole


def test_later_copies_of_passages_go(spark):
    texts = ["a\nb\nc\nd", "x\na\nb\n\nc\ny", "a\nb", None, "", "a\nb"]
    got = {r.doc_id: r.text for r in line_dedup.remove_repeated_lines(frame(spark, texts)).collect()}
    assert got == {0: "a\nb\nc\nd", 1: "x\ny", 2: "a\nb", 3: None, 4: "", 5: ""}


def test_long_passages_of_one_or_two_lines_go(spark):
    one, half, short = (" ".join(f"{x}{k}" for k in range(n)) for x, n in (("a", 51), ("b", 26), ("c", 50)))
    unspaced = "漢" * 51
    first = "\n".join(["p", one, "q", half, half.upper(), "r", short, "s", unspaced, "t"])
    later = "\n".join(["1", one, "2", half, "", half.upper(), "3", short, "4", unspaced, "5", half, "6"])
    got = {r.doc_id: (r.text, r.n_removed) for r in line_dedup.remove_repeated_lines(frame(spark, [first, later])).collect()}
    assert got == {0: (first, 0), 1: ("\n".join(["1", "2", "3", short, "4", "5", half, "6"]), 5)}


def test_mixing_meets_the_weights(spark):
    docs = spark.range(20_000).selectExpr("id doc_id", "'text' text", "if(id % 10 = 0, null, 'big') source", "1 copy")
    weights = spark.createDataFrame([(None, 1.0), ("big", 1.0), ("absent", 0.0)], "source string, weight double")
    n = {r.source: r["count"] for r in mixing.mix(docs, weights).groupBy("source").count().collect()}
    assert abs(n[None] - 10_000) < 500 and abs(n["big"] - 10_000) < 500
    assert mixing.mix(docs.limit(0), weights).count() == 0


def test_languages_and_scores_of_held_out_texts(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/sf0.01/documents.parquet")
    known = language_id.learn(docs.where("doc_id % 4 != 2"))
    held = language_id.identify(docs.where("doc_id % 4 = 2 and lang is not null"), known).where("lang_pred != 'und'")
    assert held.where("lang = lang_pred").count() > 0.9 * held.count()
    odd = suffix_tree_lm.score(frame(spark, made_up(5)), frame(spark, made_up(5))).collect()
    assert all(r.n_known == r.n_tokens and r.score < 0 for r in odd) and len(odd) == 11


def test_licenses_come_from_the_file_or_the_nearest_folder(spark):
    rows = [("a/LICENSE", "Released under the MIT License."), ("a/b/c.txt", "code"), ("d.txt", None), (None, ""), ("a/e.py", "x\nLicensed under CC BY-NC 4.0.")]
    got = {r.path: (r.license, r.from_folder) for r in licenses.scan_licenses(spark.createDataFrame(rows, "path string, text string")).collect()}
    assert got == {"a/LICENSE": ("MIT", None), "a/b/c.txt": ("MIT", "a"), "d.txt": (None, None), None: (None, None), "a/e.py": ("CC-BY-NC-4.0", None)}


def test_notices_weigh_the_same_in_larger_tables(spark):
    notice = "This work is licensed under the GNU General Public License, version 3."
    draw = random.Random(4)
    lines = [" ".join(f"{draw.choice('abcd')}{draw.choice('efgh')}" for _ in range(9)) for _ in range(190)]
    lines += [notice] * 5 + ["this work of the day"] * 5
    got = []
    for times in (1, 200):
        files = spark.createDataFrame([(str(k), x) for k, x in enumerate(lines)], "path string, text string")
        files = files.crossJoin(spark.range(times)).drop("id")
        row = licenses.scan_licenses(files).where("path = '190'").first()
        got.append(row.cosine)
        assert row.license == "GPL-3.0"
    assert abs(got[0] - got[1]) < 0.01


def test_closest_lines_match_plain_cosines(spark):
    draw = random.Random(5)
    pool = [w for _, notice in licenses.TEMPLATES for w in notice.split()] + [f"x{chr(97 + k % 26)}{chr(97 + k // 26)}" for k in range(300)]
    texts = ["\n".join(" ".join(draw.choices(pool, k=8)) for _ in range(6)) for _ in range(60)]
    lines = [licenses.WORD.findall(x.lower()) for t in texts for x in t.splitlines()]
    idf = lambda w: np.log((1 + len(lines)) / (1 + sum(w in x for x in lines))) + 1

    def cosine(a, b):
        square = lambda x: sum((x.count(w) * idf(w)) ** 2 for w in set(x))
        return sum(a.count(w) * b.count(w) * idf(w) ** 2 for w in set(a) & set(b)) / np.sqrt(square(a) * square(b))

    files = spark.createDataFrame([(str(k), t) for k, t in enumerate(texts)], "path string, text string")
    notices = [licenses.WORD.findall(x.lower()) for _, x in licenses.TEMPLATES]
    for row in licenses.scan_licenses(files).collect():
        own = lines[6 * int(row.path) : 6 * int(row.path) + 6]
        assert abs(row.cosine - max(cosine(a, b) for a in own for b in notices)) < 1e-9


def test_full_texts_and_headers_name_their_license(spark):
    texts = {f.stem: f.read_text("utf-8") for f in (Path(licenses.__file__).parent / "license_texts").glob("*.txt")}
    rows = [(f"{k}/LICENSE", "Copyright (c) 2020 A. Person. All rights reserved.\n\n" + t) for k, t in texts.items()]
    rows += [(f"{k}/code.py", "value = 1\n") for k in texts]
    rows += [(f"headers/{k}", "#!/bin/sh\n" + re.sub("(?m)^", "# ", t) + "\nimport os\n" + "total = first_value + other_value\n" * 300) for k, t in texts.items() if "header" in k or k == "MIT"]
    draw = random.Random(6)
    rows += [(f"other/{k}", "\n".join(" ".join(draw.choices("the of and to a in is it for on with day".split(), k=12)) for _ in range(20))) for k in range(300)]
    got = {r.path: r.license for r in licenses.scan_licenses(spark.createDataFrame(rows, "path string, text string")).collect()}
    wrong = {p: x for p, x in got.items() if x != (None if p.startswith("other/") else p.replace("headers/", "").split("/")[0].split("_")[0])}
    assert not wrong


def test_new_words_are_encoded_together():
    encoder = token_files.Encoder(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    tokenizer, given = encoder.tokenizer, []

    class Counted:
        def encode_batch_fast(self, texts, **settings):
            given.extend(texts)
            return tokenizer.encode_batch_fast(texts, **settings)

    encoder.tokenizer = Counted()
    texts = [" ".join(f"word{k}x{j}" for j in range(100)) for k in range(50)]
    assert [x.tolist() for x in encoder(pa.array(texts))] == [tokenizer.encode(t).ids for t in texts]
    assert len(given) < 100
