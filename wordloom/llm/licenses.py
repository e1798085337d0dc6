"""License scans of source trees: headers by TF-IDF cosine, then inheritance by folder.

Each line of a file is compared with short license notices. The whole file, and runs of
up to five neighbouring paragraphs, are compared with full license texts and standard
headers; a match with these goes before one of a single line. A file without a
notice of its own gets the license of the nearest folder above it that holds a license file.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wordloom.llm.staging import stored
from wordloom.session import ship_by_value

ship_by_value(__name__)

#: Notices by SPDX name.
TEMPLATES = [
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0"),
    ("BSD-3-Clause", "Use of this source code is governed by a BSD-style license"),
    ("CC-BY-4.0", "Licensed under CC BY 4.0"),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0"),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0"),
    ("CC0-1.0", "Dedicated to the public domain under CC0 1.0"),
    ("GPL-3.0", "Licensed under the GNU General Public License, version 3"),
    ("LGPL-3.0", "Licensed under the GNU Lesser General Public License, version 3"),
    ("MIT", "Released under the MIT License"),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software"),
    ("MPL-2.0", "Subject to the terms of the Mozilla Public License, version 2.0"),
    ("Proprietary", "All rights reserved"),
]
LICENSE_FILE = r"(?i)^(licen[cs]e|copying)(\..*)?$"
LEAST_COSINE = 0.8
#: Words that a run of paragraphs must have to be compared with full texts and headers.
LEAST_WORDS = 20
#: Paragraphs of the longest header.
RUN_PARAGRAPHS = 5
COMMENT = ("#", "*", "/", ";", "%", "--", "!")
WORD = re.compile(r"[a-z]+(?:-[a-z]+)*|\d+(?:\.\d+)*")


#: Share of all words above which a word's count is sent to every task; at most 250,000 words.
FREQUENT_SHARE = 4e-6
#: Distinct words held before partial counts are passed on.
HELD_WORDS = 1 << 19
FOUND = "array<struct<at int, license string, dot double, known double, rare array<struct<word string, times bigint>>>>"


def license_texts() -> list[tuple[str, Counter[str]]]:
    """SPDX name and words of the full texts and standard headers, from the folder beside this module."""
    files = sorted((Path(__file__).parent / "license_texts").glob("*.txt"))
    return [(f.stem.split("_")[0], Counter(WORD.findall(f.read_text("utf-8").lower()))) for f in files]


def count_lines(files: DataFrame, text_col: str = "text") -> DataFrame:
    """(word, n): in how many lines each word occurs. The empty word stands for all lines."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: Counter[str] = Counter()

        def partial() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(found.keys(), pa.string()), pa.array(found.values(), pa.int64())], names=["word", "n"])

        for batch in batches:
            for text in batch.column(0):
                for line in (text.as_py() or "").lower().splitlines():
                    found[""] += 1
                    found.update(set(WORD.findall(line)))
                if len(found) > HELD_WORDS:
                    yield partial()
                    found = Counter()
        yield partial()

    return files.select(text_col).mapInArrow(counted, "word string, n bigint").groupBy("word").agg(F.sum("n").alias("n"))


def paragraphs_of(lines: list[str], words: list[Counter[str]]) -> list[Counter[str]]:
    """Words of each paragraph. It ends at a line without words, and where comments begin or end."""
    out: list[Counter[str]] = []
    before = None
    for line, own in zip(lines, words):
        kind = line.lstrip().startswith(COMMENT) if own else None
        if own and kind != before:
            out.append(Counter())
        if own:
            out[-1].update(own)
        before = kind
    return out


def _part(at: int, name: str, dot: float, known: float, rare: dict[str, int]) -> dict:
    return {"at": at, "license": name, "dot": dot, "known": known, "rare": [{"word": w, "times": n} for w, n in rare.items()]}


class Matcher:
    """Parts of a text that may be the closest to a template by cosine of TF-IDF vectors.

    ``counts`` has the words of the templates and ``texts`` and all words in more than ``often`` lines.
    The weights of other words are known within bounds only.
    """

    def __init__(self, n_lines: int, often: int, counts: dict[str, int], texts: list[tuple[str, Counter[str]]]) -> None:
        def weight(n: int) -> float:
            return math.log((1 + n_lines) / (1 + n)) + 1

        self.idf = {w: weight(n) for w, n in counts.items()}
        self.absent, self.least, self.most = weight(0), weight(often) ** 2, weight(1) ** 2
        self.postings: dict[str, list[tuple[int, float]]] = {}
        for k, (_, notice) in enumerate(TEMPLATES):
            vector = {w: n * self.idf.get(w, self.absent) for w, n in Counter(WORD.findall(notice.lower())).items()}
            length = math.sqrt(sum(x * x for x in vector.values()))
            for word, x in vector.items():
                self.postings.setdefault(word, []).append((k, x / length))
        self.names = [name for name, _ in texts]
        self.place = {w: k for k, w in enumerate(sorted({w for _, words in texts for w in words}))}
        self.texts = np.zeros((len(self.place), len(texts)))
        for k, (_, words) in enumerate(texts):
            for word, n in words.items():
                self.texts[self.place[word], k] = n * self.idf.get(word, self.absent)
        self.texts /= np.linalg.norm(self.texts, axis=0)

    def measured(self, words: Counter[str]) -> tuple[str, float, float, dict[str, int]] | None:
        """Closest template, dot product with it, square sum of the known weights, and the other words."""
        dots = [0.0] * len(TEMPLATES)
        for word in words.keys() & self.postings.keys():
            own = words[word] * self.idf.get(word, self.absent)
            for k, weight in self.postings[word]:
                dots[k] += weight * own
        top = max(dots)
        return (TEMPLATES[dots.index(top)][0], top, *self._length(words)) if top else None

    def _length(self, words: Counter[str]) -> tuple[float, dict[str, int]]:
        known = sum((n * self.idf[w]) ** 2 for w, n in words.items() if w in self.idf)
        return known, {w: n for w, n in words.items() if w not in self.idf}

    def long_matches(self, paragraphs: list[Counter[str]], least_cosine: float) -> list[dict]:
        """The whole text, and runs of its paragraphs, that can reach ``least_cosine`` with a full text or header."""
        found: list[dict] = []

        def compare(words: Counter[str]) -> None:
            shared = [w for w in words if w in self.place]
            if words.total() < LEAST_WORDS or not shared:
                return
            own = np.array([words[w] * self.idf.get(w, self.absent) for w in shared])
            dots = own @ self.texts[[self.place[w] for w in shared]]
            known, rare = self._length(words)
            if dots.max() >= least_cosine * math.sqrt(known + self.least * sum(n * n for n in rare.values())) - 1e-9:
                found.append(_part(-1 - len(found), self.names[dots.argmax()], float(dots.max()), known, rare))

        for first in range(len(paragraphs)):
            run: Counter[str] = Counter()
            for words in paragraphs[first : first + RUN_PARAGRAPHS]:
                run.update(words)
                compare(run)
        if len(paragraphs) > RUN_PARAGRAPHS:
            whole: Counter[str] = Counter()
            for words in paragraphs:
                whole.update(words)
            compare(whole)
        return found

    def closest(self, lines: list[Counter[str]]) -> list[dict]:
        """The lines that can be the closest one, whatever the weights of their rare words are."""
        found, sure, seen = [], 0.0, set()
        for at, words in enumerate(lines):
            one = self.measured(words)
            if one:
                name, dot, known, rare = one
                times = sum(n * n for n in rare.values())
                highest = dot / math.sqrt(known + self.least * times)
                if (highest > sure + 1e-12 or (rare and highest >= sure)) and (same := frozenset(words.items())) not in seen:
                    seen.add(same)
                    sure = max(sure, dot / math.sqrt(known + self.most * times))
                    found.append((highest, _part(at, name, dot, known, rare)))
        return [x for highest, x in found if highest >= sure - 1e-12]


def scan_licenses(
    files: DataFrame, least_cosine: float = LEAST_COSINE, path_col: str = "path", text_col: str = "text"
) -> DataFrame:
    """One row per row of ``files``: (path, license, cosine, from_folder).

    ``license`` is that of the file's own text, header or notice that reaches ``least_cosine``;
    ``from_folder`` is then NULL. Otherwise it is that of the nearest folder above, named by
    ``from_folder``, with a file called LICENSE, LICENCE or COPYING that has a notice; of
    several such files the closest notice counts, then the name that sorts first. Both are
    NULL if there is none, and for NULL paths without a notice. ``cosine`` is that of the
    text or header found in the file itself, or else of its closest line.
    """
    counts = stored(count_lines(files, text_col), "line-counts")
    n_lines, n_words = counts.agg(F.sum(F.when(F.col("word") == "", F.col("n"))), F.sum("n")).first()
    n_lines, often = n_lines or 0, max(1, int(FREQUENT_SHARE * (n_words or 0)))
    texts = license_texts()
    named = sorted({w for _, notice in TEMPLATES for w in WORD.findall(notice.lower())}.union(*(words for _, words in texts)))
    sent = F.col("word").isin(named) | (F.col("n") > often)
    known = counts.where(sent & (F.col("word") != "")).toArrow()
    known = files.sparkSession.sparkContext.broadcast((dict(zip(known.column(0).to_pylist(), known.column(1).to_pylist())), texts))

    def matched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        matcher = Matcher(n_lines, often, *known.value)
        word = pa.struct([("word", pa.string()), ("times", pa.int64())])
        line = [("at", pa.int32()), ("license", pa.string()), ("dot", pa.float64()), ("known", pa.float64()), ("rare", pa.list_(word))]

        def parts_of(text: str | None) -> list[dict]:
            lines = (text or "").lower().splitlines()
            words = [Counter(WORD.findall(x)) for x in lines]
            return matcher.closest(words) + matcher.long_matches(paragraphs_of(lines, words), least_cosine)

        for batch in batches:
            found = pa.array([parts_of(t.as_py()) for t in batch.column(1)], pa.list_(pa.struct(line)))
            yield pa.RecordBatch.from_arrays([batch.column(0), found], names=["path", "found"])

    out = files.select(F.col(path_col).cast("string").alias("path"), text_col).mapInArrow(matched, f"path string, found {FOUND}")
    out = stored(out.withColumn("row", F.monotonically_increasing_id()), "license-lines")
    lines = out.select("row", F.explode("found").alias("line")).select("row", "line.*")
    # Rare words meet their counts in a join; no word of it is in many lines.
    rare = lines.select("row", "at", F.explode("rare").alias("w")).select("row", "at", "w.*").join(counts.where(~sent), "word")
    weight = F.col("times") * (F.log(F.lit(float(1 + n_lines)) / (1 + F.col("n"))) + 1)
    rare = rare.groupBy("row", "at").agg(F.sum(weight * weight).alias("more"))
    cosine = F.round(F.col("dot") / F.sqrt(F.col("known") + F.coalesce("more", F.lit(0.0))), 12)
    best = lines.join(rare, ["row", "at"], "left").select("row", "at", "license", cosine.alias("cosine"))
    best = best.where((F.col("at") >= 0) | (F.col("cosine") >= least_cosine))
    best = best.groupBy("row").agg(F.max(F.struct(F.col("at") < 0, "cosine", -F.col("at"), F.col("license").alias("closest"))).alias("best"))
    best = best.select("row", "best.closest", "best.cosine")
    parts = F.split("path", "/")
    scanned = out.select("row", "path").join(best, "row", "left").select(
        "path", F.when(F.col("cosine") >= least_cosine, F.col("closest")).alias("own"), F.coalesce("cosine", F.lit(0.0)).alias("cosine")
    )
    scanned = scanned.withColumn("folder", F.array_join(F.slice(parts, 1, F.size(parts) - 1), "/"))
    offers = scanned.where(F.element_at(parts, -1).rlike(LICENSE_FILE) & F.col("own").isNotNull())
    offers = offers.groupBy(F.col("folder").alias("above")).agg(F.min_by("own", F.struct(-F.col("cosine"), "own")).alias("offered"))
    steps = F.split("folder", "/")
    above = F.transform(F.sequence(F.lit(0), F.size(steps)), lambda n: F.array_join(F.slice(steps, 1, n), "/"))
    folders = scanned.where("folder is not null").select("folder").distinct().select("folder", F.explode(F.array_distinct(above)).alias("above"))
    nearest = folders.join(offers, "above").groupBy("folder").agg(F.max_by(F.struct("above", "offered"), F.length("above")).alias("near"))
    out = scanned.join(nearest, "folder", "left")
    return out.select(
        "path",
        F.coalesce("own", "near.offered").alias("license"),
        "cosine",
        F.when(F.col("own").isNull(), F.col("near.above")).alias("from_folder"),
    )
