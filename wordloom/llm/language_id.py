"""Language identification with hyperdimensional profiles of letter n-grams.

Every letter has a random vector of +1 and -1. An n-gram's vector binds (multiplies) its
letters' vectors, each rotated by the letter's place. A text's or a language's vector
bundles (adds) the vectors of its n-grams. A text gets the language with the closest
vector by cosine.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wordloom.session import ship_by_value

ship_by_value(__name__)

DIMENSIONS = 512
GRAM = 3
SEED = 7
UNKNOWN = "und"
#: N-gram entries whose vectors are held at once.
ENTRIES = 40_000


class Profiler:
    """Bundles texts into vectors; holds the letters' vectors met so far."""

    def __init__(self, dimensions: int, seed: int) -> None:
        self.dimensions, self.seed = dimensions, seed
        self.row_of: dict[int, int] = {0: 0}
        self.rows = [self._random(0)]

    def _random(self, code: int) -> np.ndarray:
        return np.random.default_rng([self.seed, code]).integers(0, 2, self.dimensions, np.int8) * 2 - 1

    def grams(self, text: str | None) -> tuple[np.ndarray, np.ndarray]:
        """The text's distinct n-grams, packed in 21 bits a letter, and their counts.

        Case is folded; anything but letters counts as one gap, letter 0. N-grams with a
        gap in the middle are left out.
        """
        codes = np.frombuffer((text or "").lower().encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.int64)
        if not len(codes):
            return codes, codes
        met = np.flatnonzero(np.bincount(codes))
        letters = np.zeros(int(met[-1]) + 1, bool)
        letters[[c for c in met.tolist() if chr(c).isalpha()]] = True
        isletter = letters[codes]
        if not isletter.any():
            return codes[:0], codes[:0]
        codes = np.where(isletter, codes, 0)
        codes = np.concatenate([[0], codes[isletter | np.r_[True, isletter[:-1]]], [0]])
        packed = codes[:-2] << 42 | codes[1:-1] << 21 | codes[2:]
        return np.unique(packed[codes[1:-1] > 0], return_counts=True)

    def _vectors(self, packed: np.ndarray) -> np.ndarray:
        parts = np.stack([packed >> 42, packed >> 21 & 0x1FFFFF, packed & 0x1FFFFF])
        letters, places = np.unique(parts, return_inverse=True)
        for code in letters.tolist():
            if code not in self.row_of:
                self.row_of[code] = len(self.rows)
                self.rows.append(self._random(code))
        table = np.stack([self.rows[self.row_of[c]] for c in letters.tolist()])
        out = np.ones((len(packed), self.dimensions), np.int8)
        for k, place in enumerate(places.reshape(parts.shape)):
            out *= np.roll(table, GRAM - 1 - k, axis=1)[place]
        return out.astype(np.float32)

    def bundle(self, grams: list[tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
        """One vector per text from its n-grams and their counts."""
        out = np.zeros((len(grams), self.dimensions), np.float64)
        sizes = [len(g) for g, _ in grams]
        ends = np.cumsum(sizes)
        if not sum(sizes):
            return out
        packed, counts = (np.concatenate(x) for x in zip(*grams))
        counts = counts.astype(np.float32)
        for start in range(0, len(packed), ENTRIES):
            stop = min(start + ENTRIES, len(packed))
            distinct, at = np.unique(packed[start:stop], return_inverse=True)
            vectors = self._vectors(distinct)
            for row in range(int(np.searchsorted(ends, start, "right")), len(grams)):
                low, high = max(start, ends[row] - sizes[row]), min(stop, ends[row])
                if low >= stop:
                    break
                out[row] += counts[low:high] @ vectors[at[low - start : high - start]]
        return out


def learn(
    docs: DataFrame, text_col: str = "text", lang_col: str = "lang", dimensions: int = DIMENSIONS, seed: int = SEED
) -> dict[str, np.ndarray]:
    """The bundled vector of each language over all labelled rows of ``docs``.

    Rows without text, letters or language teach nothing. Each task adds up its rows and
    returns one vector per language, so only sums are shuffled, and the driver gets one
    vector per language.
    """

    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        profiler, sums = Profiler(dimensions, seed), {}
        for batch in batches:
            for start in range(0, batch.num_rows, 512):
                piece = batch.slice(start, 512)
                held: dict[str, list] = {}
                for lang, text in zip(piece.column(0).to_pylist(), piece.column(1)):
                    held.setdefault(lang, []).append(profiler.grams(text.as_py()))
                for lang, grams in held.items():
                    packed, at = np.unique(np.concatenate([g for g, _ in grams]), return_inverse=True)
                    counts = np.bincount(at, np.concatenate([c for _, c in grams]), len(packed))
                    sums[lang] = sums.get(lang, 0) + profiler.bundle([(packed, counts)])[0]
        for lang, vector in sums.items():
            values = np.rint(vector).astype(np.int64)
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang] * dimensions), pa.array(np.arange(dimensions, dtype=np.int32)), pa.array(values)],
                names=["lang", "place", "value"],
            )

    rows = docs.where(F.col(lang_col).isNotNull() & F.col(text_col).isNotNull())
    rows = rows.select(F.col(lang_col).alias("lang"), F.col(text_col).alias("text"))
    sums = rows.mapInArrow(summed, "lang string, place int, value bigint").groupBy("lang", "place").agg(F.sum("value"))
    out: dict[str, np.ndarray] = {}
    for lang, place, value in sums.collect():
        out.setdefault(lang, np.zeros(dimensions))[place] = value
    return {lang: vector for lang, vector in sorted(out.items()) if vector.any()}


def identify(docs: DataFrame, languages: dict[str, np.ndarray], text_col: str = "text", seed: int = SEED) -> DataFrame:
    """``docs`` with the columns lang_pred and score added, replacing columns of those names.

    ``languages`` comes from ``learn`` with the same seed. Only the text is looked at.
    ``score`` is the cosine with the predicted language, 0 at least. Texts that are NULL or
    have no letter get ``und`` and 0, and so does every text if no language was learned.
    On equal cosines the language that sorts first wins.
    """
    names = list(languages)
    table = np.stack([v / np.linalg.norm(v) for v in languages.values()]) if names else np.zeros((1, DIMENSIONS))
    kept = docs.drop("lang_pred", "score")
    text_at = kept.columns.index(text_col)
    schema = T.StructType([*kept.schema.fields, T.StructField("lang_pred", T.StringType()), T.StructField("score", T.DoubleType())])

    def predicted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        profiler = Profiler(table.shape[1], seed)
        for batch in batches:
            langs, scores = [], []
            for start in range(0, batch.num_rows, 512):
                texts = batch.column(text_at).slice(start, 512)
                vectors = profiler.bundle([profiler.grams(t.as_py()) for t in texts])
                lengths = np.linalg.norm(vectors, axis=1)
                cosines = vectors @ table.T / np.where(lengths > 0, lengths, 1)[:, None]
                best = cosines.argmax(axis=1)
                known = (lengths > 0) & bool(names)
                langs += [names[b] if k else UNKNOWN for b, k in zip(best, known)]
                scores.append(np.where(known, np.clip(cosines.max(axis=1), 0, 1), 0.0))
            added = [pa.array(langs, pa.string()), pa.array(np.concatenate(scores) if scores else [], pa.float64())]
            yield pa.RecordBatch.from_arrays([*batch.columns, *added], names=schema.names)

    return kept.mapInArrow(predicted, schema)
