"""Language identification with hyperdimensional profiles.

Every letter has a fixed random vector of +1 and -1.  An n-gram of letters is
the product of its letters' vectors, each rotated by its place (binding); a text
is the sum of its n-grams (bundling), and a language the sum of its documents.
A text gets the language whose profile has the highest cosine with its vector.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartlens.llm.batches import documents, pieces, raw_texts

DIMENSIONS = 1024
_SCALE = 1 << 20  # profiles are summed as whole numbers, so the order of rows doesn't matter
_SPACE = 0
_AT_ONCE = 8192  # trigrams whose vectors are held at a time


class GramEncoder:
    """Vectors of texts by trigrams of lower-cased letters; a run of other
    characters is one space, and a gram never spans a space."""

    def __init__(self, dimensions: int = DIMENSIONS, seed: int = 7):
        self.dimensions, self.seed = dimensions, seed
        self._letter = np.fromiter((chr(c).isalpha() for c in range(0x110000)), dtype=bool, count=0x110000)
        self._vectors: dict[int, np.ndarray] = {}

    def _vector(self, letter: int) -> np.ndarray:
        if letter not in self._vectors:
            draw = np.random.default_rng([self.seed, letter])
            self._vectors[letter] = draw.integers(0, 2, self.dimensions, dtype=np.int8) * 2 - 1
        return self._vectors[letter]

    def counts(self, texts: list[str]) -> tuple[np.ndarray, Iterator[tuple[np.ndarray, np.ndarray]]]:
        """The number of trigrams of each text, and for some thousand distinct trigrams at a
        time, how often each text has them, and their vectors."""
        joined = "\n".join(texts).lower() + "\n"
        # Lower-casing can lengthen a text, so lengths are taken afterwards.
        points = np.frombuffer(joined.encode("utf-32-le", "replace"), dtype="<u4")
        lengths = np.array([len(t.lower()) for t in texts]) + 1
        owner = np.repeat(np.arange(len(texts), dtype=np.int64), lengths)
        letters = np.where(self._letter[points], points, _SPACE)
        keep = np.ones(len(letters), dtype=bool)
        keep[1:] = (letters[1:] != _SPACE) | (letters[:-1] != _SPACE)
        letters, owner = letters[keep], owner[keep]
        alphabet, codes = self._distinct(letters, 0x110000)
        codes = np.concatenate([[np.searchsorted(alphabet, _SPACE)], codes]).astype(np.int64)
        size = len(alphabet)
        middle = np.flatnonzero(letters[:-1] != _SPACE)
        gram = (codes[middle] * size + codes[middle + 1]) * size + codes[middle + 2]
        grams, which = self._distinct(gram, size ** 3)
        return np.bincount(owner[middle], minlength=len(texts)), self._bound(alphabet, grams, which, owner[middle], len(texts))

    def _bound(self, alphabet: np.ndarray, grams: np.ndarray, which: np.ndarray, owner: np.ndarray, n: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        vectors = np.stack([self._vector(int(c)) for c in alphabet])
        rotated = [np.roll(vectors, place, axis=1) for place in range(3)]
        if len(grams) > _AT_ONCE:
            order = np.argsort(which, kind="stable")
            which, owner = which[order], owner[order]
        for start in range(0, len(grams), _AT_ONCE):
            own = grams[start:start + _AT_ONCE]
            part = slice(*np.searchsorted(which, (start, start + len(own)))) if len(grams) > _AT_ONCE else slice(None)
            table = np.bincount(owner[part] * len(own) + which[part] - start, minlength=n * len(own))
            bound = np.ones((len(own), self.dimensions), dtype=np.int8)
            for letters, code in zip(rotated, (own // len(alphabet) // len(alphabet), own // len(alphabet) % len(alphabet), own % len(alphabet))):
                bound *= letters[code]
            yield table.reshape(n, len(own)).astype(np.float32), bound.astype(np.float32)

    @staticmethod
    def _distinct(values: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Sorted distinct values and each value's index, without a sort while the range is small."""
        if size > 1 << 22:
            return np.unique(values, return_inverse=True)
        seen = np.zeros(size, dtype=bool)
        seen[values] = True
        distinct = np.flatnonzero(seen)
        index = np.zeros(size, dtype=np.int64)
        index[distinct] = np.arange(len(distinct))
        return distinct, index[values]


@dataclass(frozen=True)
class LanguageProfiles:
    languages: list[str]
    vectors: np.ndarray  # a row of length 1 for each language
    seed: int = 7


def _texts(batch: pa.RecordBatch) -> list[str]:
    return [raw.decode("utf-8", "replace") for raw in raw_texts(batch, "text")]


def learn_profiles(docs: DataFrame, text_col: str = "text", lang_col: str = "lang",
                   dimensions: int = DIMENSIONS, seed: int = 7) -> LanguageProfiles:
    """Profiles of all languages in ``docs``.  Each document counts once
    whatever its length; rows without text, letters or language are left out.
    Only one vector for each language reaches Spark's driver."""
    def bundle(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, sums = GramEncoder(dimensions, seed), {}
        for batch in pieces(batches, "text", max_bytes=1 << 20, max_rows=512):
            total, parts = encoder.counts(_texts(batch))
            share = (1 / np.maximum(total, 1)).astype(np.float32)
            langs = np.array(batch.column("lang").to_pylist(), dtype=object)
            of_lang = {lang: np.where(langs == lang, share, np.float32(0)) for lang in set(langs)}
            for table, vectors in parts:
                for lang, weights in of_lang.items():
                    sums[lang] = sums.get(lang, 0) + weights @ table @ vectors
        for lang, vector in sums.items():
            yield pa.RecordBatch.from_arrays([
                pa.array([lang] * dimensions), pa.array(np.arange(dimensions, dtype=np.int32)),
                pa.array(np.rint(vector.astype(np.float64) * _SCALE).astype(np.int64))], names=["lang", "place", "value"])

    rows = docs.select(F.col(text_col).alias("text"), F.col(lang_col).alias("lang")).where("text is not null and lang is not null")
    sums = rows.mapInArrow(bundle, "lang string, place int, value long").groupBy("lang", "place").agg(F.sum("value").alias("value"))
    learned: dict[str, np.ndarray] = {}
    for lang, place, value in sums.collect():
        learned.setdefault(lang, np.zeros(dimensions))[place] = value
    languages = sorted(lang for lang, vector in learned.items() if vector.any())
    vectors = np.array([learned[lang] / np.linalg.norm(learned[lang]) for lang in languages]).reshape(-1, dimensions)
    return LanguageProfiles(languages, vectors.astype(np.float32), seed)


def identify_language(docs: DataFrame, profiles: LanguageProfiles, text_col: str = "text",
                      lang_col: str = "lang_pred", score_col: str = "score") -> DataFrame:
    """``docs`` with the predicted language and its cosine, 0 to 1.

    A text that is null or has no letter gets ``und`` and score 0, as do all
    texts when no language was learned.  All columns and rows are kept; columns
    that already have the new names are replaced.
    """
    @F.arrow_udf("struct<lang:string,score:double>")
    def predict(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = GramEncoder(profiles.vectors.shape[1], profiles.seed)
        names = np.array([*profiles.languages, "und"], dtype=object)
        for column in texts:
            found, scores = [], []
            for batch in pieces([pa.RecordBatch.from_arrays([column], names=["text"])], "text", max_bytes=1 << 20, max_rows=512):
                total, parts = encoder.counts(_texts(batch))
                best, score = np.full(len(total), -1), np.zeros(len(total))
                if profiles.languages:
                    bundled = np.zeros((len(total), encoder.dimensions), np.float32)
                    for table, vectors in parts:
                        bundled += table @ vectors
                    cosine = bundled @ profiles.vectors.T / np.maximum(np.linalg.norm(bundled, axis=1, keepdims=True), 1e-9)
                    best = np.where(total > 0, cosine.argmax(axis=1), -1)
                    score = np.where(best < 0, 0, np.clip(cosine.max(axis=1), 0, 1)).astype(np.float64)
                found += names[best].tolist()
                scores.append(score)
            yield pa.StructArray.from_arrays([pa.array(found, pa.string()), pa.array(np.concatenate([np.zeros(0), *scores]))], names=["lang", "score"])

    # Only the texts go to Python; the other columns stay where they are.
    kept = docs.drop(lang_col, score_col)
    judged = kept.withColumn("_judged", predict(F.col(text_col)))
    return judged.select(*(F.col(f"`{c}`") for c in kept.columns), F.col("_judged.lang").alias(lang_col), F.col("_judged.score").alias(score_col))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language.  A third of the documents, chosen by
    a checksum of their id, is held out of the learning, to measure accuracy on."""
    docs = documents(spark, data_dir).withColumn("held_out", F.crc32(F.col("doc_id").cast("string")) % 3 == 1)
    profiles = learn_profiles(docs.where(~F.col("held_out")))
    return identify_language(docs.select("doc_id", "held_out", "text"), profiles).drop("text")
