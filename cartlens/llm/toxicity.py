"""Severity of toxic text by cumulative-link ordinal regression.

The model has one weight for each text feature and one threshold between each
pair of neighbouring grades: P(grade > k) = sigmoid(w.x - b_k), b_0 < b_1 < ...
All thresholds share the weights, so a word moves a text along one scale, and
the expected severity is the sum of these chances.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartlens.llm.batches import documents, pieces, raw_texts
from cartlens.session import materialize

#: ASCII punctuation and digits separate words; other bytes stay as they are.
_FOLD = bytes(b if chr(b).isalpha() or b >= 128 else 32 for b in range(256))
_STEMS = (5, 7)
_FEATURES_PER_TERM = 2


def _terms(word: str) -> set[str]:
    """A word is known by itself and by its first letters, so that inflected
    forms share a weight: ``word|`` is the whole word, ``word`` a beginning."""
    return {word + "|", *(word[:n] for n in _STEMS if len(word) >= n)}


def _word_counts(raw: bytes) -> Counter:
    return Counter(raw.decode("utf-8", "replace").lower().encode("utf-8", "replace").translate(_FOLD).split())


class _TermIndex:
    """Finds the chosen terms in texts, remembering the words it has met."""

    def __init__(self, terms: list[str]):
        self._index = {term: i for i, term in enumerate(terms)}
        self._known: dict[bytes, tuple[int, ...]] = {}

    def hits(self, raw: bytes) -> tuple[dict[int, int], int]:
        """Occurrences by term, and the number of words."""
        found: dict[int, int] = {}
        counts = _word_counts(raw)
        if len(self._known) > 500_000:
            self._known.clear()
        for word, n in counts.items():
            terms = self._known.get(word)
            if terms is None:
                terms = tuple(self._index[t] for t in _terms(word.decode("utf-8", "replace")) if t in self._index)
                self._known[word] = terms
            for term in terms:
                found[term] = found.get(term, 0) + n
        return found, counts.total()


def _features(found: dict[int, int], n_words: int) -> tuple[list[int], list[float]]:
    """Two features for each term: that it occurs, and how densely."""
    places, values = [], []
    for term, n in found.items():
        places += [term * _FEATURES_PER_TERM, term * _FEATURES_PER_TERM + 1]
        values += [1.0, float(np.log1p(100.0 * n / n_words))]
    return places, values


@dataclass(frozen=True)
class SeverityModel:
    terms: list[str]
    weights: np.ndarray
    thresholds: np.ndarray

    def exceed(self, scores: np.ndarray) -> np.ndarray:
        """Chance of a grade above each threshold, for every score."""
        return 1 / (1 + np.exp(-np.clip(scores[:, None] - self.thresholds, -40, 40)))


def fit_cumulative_link(x: np.ndarray, grades: np.ndarray, penalty: float = 1e-3, steps: int = 400,
                        rate: float = 0.05) -> tuple[np.ndarray, np.ndarray]:
    """Weights and ordered thresholds that maximise the likelihood of the
    grades 0..K under an L2 penalty, by Adam.  Thresholds are a first value and
    positive gaps, so they stay in order."""
    levels = int(grades.max())
    share = [np.clip((grades > k).mean(), 1e-4, 1 - 1e-4) for k in range(levels)]
    start = np.array([np.log((1 - s) / s) for s in share])
    gaps = np.log(np.maximum(np.diff(start), 1e-2))
    theta = np.concatenate([np.zeros(x.shape[1]), start[:1], gaps])
    mean, square = np.zeros_like(theta), np.zeros_like(theta)
    n_weights, rows = x.shape[1], np.arange(len(x))
    for step in range(1, steps + 1):
        gaps = np.exp(theta[n_weights + 1:])
        bounds = np.concatenate([theta[n_weights:n_weights + 1], theta[n_weights] + np.cumsum(gaps)])
        over = 1 / (1 + np.exp(-np.clip(x @ theta[:n_weights].astype(x.dtype) - bounds[:, None], -40, 40)))
        padded = np.vstack([np.ones(len(x)), over, np.zeros(len(x))])
        chance = np.maximum(padded[grades, rows] - padded[grades + 1, rows], 1e-9)
        slope = np.vstack([np.zeros(len(x)), over * (1 - over), np.zeros(len(x))])
        up, down = slope[grades, rows] / chance, slope[grades + 1, rows] / chance
        by_score = -(up - down) / len(x)
        by_bound = np.array([(up[grades == k + 1].sum() - down[grades == k].sum()) / len(x) for k in range(levels)])
        tail = np.cumsum(by_bound[::-1])[::-1]  # a gap moves every threshold above it
        gradient = np.concatenate([x.T @ by_score.astype(x.dtype) + penalty * theta[:n_weights], tail[:1], tail[1:] * gaps])
        mean, square = 0.9 * mean + 0.1 * gradient, 0.999 * square + 0.001 * gradient ** 2
        theta = theta - rate * (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.999 ** step)) + 1e-8)
    return theta[:n_weights], np.concatenate([theta[n_weights:n_weights + 1], theta[n_weights] + np.cumsum(np.exp(theta[n_weights + 1:]))])


def learn_severity(labelled: DataFrame, max_terms: int = 1000, levels: int = 3) -> SeverityModel | None:
    """Fit a model on ``labelled`` (text, toxic 0/1), a table of bounded size.

    Terms are those that best tell toxic from clean texts.  Clean texts have
    grade 0; toxic ones are graded 1 to ``levels`` by how densely such terms
    stand in them, in groups of equal size.  None if a class is missing.
    """
    def tally(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        toxic, clean = Counter(), Counter()
        for batch in pieces(batches, "text"):
            for raw, label in zip(raw_texts(batch, "text"), batch.column("toxic").to_pylist()):
                present = {t for w in _word_counts(raw) for t in _terms(w.decode("utf-8", "replace"))}
                (toxic if label else clean).update(present)
        terms = list(toxic.keys() | clean.keys())
        yield pa.RecordBatch.from_arrays([pa.array(terms, pa.string()), pa.array([toxic[t] for t in terms], pa.int64()),
                                          pa.array([clean[t] for t in terms], pa.int64())], names=["term", "toxic", "clean"])

    sizes = {row.toxic: row["count"] for row in labelled.groupBy((F.col("toxic") != 0).alias("toxic")).count().collect()}
    if len(sizes) < 2:
        return None
    share_toxic = (F.col("toxic") + 0.5) / (sizes[True] + 1)
    share_clean = (F.col("clean") + 0.5) / (sizes[False] + 1)
    terms = (labelled.mapInArrow(tally, "term string, toxic long, clean long").groupBy("term")
             .agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
             .where(F.col("toxic") >= 3)
             .withColumn("gain", (share_toxic - share_clean) * F.log(share_toxic / share_clean))
             .where(share_toxic > share_clean)
             .orderBy(F.desc("gain"), "term").limit(max_terms).collect())
    names, ratio = [t.term for t in terms], np.array([np.log((t.toxic + 0.5) / (t.clean + 0.5)) for t in terms])

    def vectorise(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = _TermIndex(names)
        for batch in pieces(batches, "text"):
            rows = [_features(*index.hits(raw)) for raw in raw_texts(batch, "text")]
            yield pa.RecordBatch.from_arrays([
                batch.column("toxic").cast(pa.int64()), pa.array([r[0] for r in rows], pa.list_(pa.int32())),
                pa.array([r[1] for r in rows], pa.list_(pa.float64()))], names=["toxic", "places", "values"])

    rows = labelled.mapInArrow(vectorise, "toxic long, places array<int>, values array<double>").collect()
    rows.sort(key=lambda r: (r.toxic, r.places, r["values"]))
    x = np.zeros((len(rows), len(names) * _FEATURES_PER_TERM), dtype=np.float32)
    for i, row in enumerate(rows):
        x[i, row.places] = row["values"]
    toxic = np.array([row.toxic != 0 for row in rows])
    density = x[:, 1::_FEATURES_PER_TERM] @ np.maximum(ratio, 0)
    cuts = np.quantile(density[toxic], np.arange(1, levels) / levels) if toxic.any() else []
    grades = np.where(toxic, 1 + np.searchsorted(np.unique(cuts), density), 0)
    _, grades = np.unique(grades, return_inverse=True)
    return SeverityModel(names, *fit_cumulative_link(x, grades))


def score_severity(docs: DataFrame, model: SeverityModel | None, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id, severity, p_toxic, toxic)``: the expected grade, the chance of any
    grade above clean, and whether that is at least a half.  Whole texts are
    read.  A null or empty text, or a missing model, gives 0, 0 and false."""
    def score(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = _TermIndex(model.terms if model else [])
        for batch in pieces(batches, "text"):
            sums, filled = np.zeros(batch.num_rows), np.zeros(batch.num_rows, dtype=bool)
            for i, raw in enumerate(raw_texts(batch, "text")):
                found, n_words = index.hits(raw)
                filled[i] = n_words > 0
                if found:
                    places, values = _features(found, n_words)
                    sums[i] = model.weights[places] @ values
            chances = model.exceed(sums) * filled[:, None] if model else np.zeros((batch.num_rows, 1))
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(chances.sum(axis=1)), pa.array(chances[:, 0].copy())],
                                             names=["id", "severity", "p_toxic"])

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    schema = f"id {rows.schema['id'].dataType.simpleString()}, severity double, p_toxic double"
    return (rows.mapInArrow(score, schema)
            .select(F.col("id").alias(id_col), "severity", "p_toxic", (F.col("p_toxic") >= 0.5).alias("toxic")))


def labelled_sample(docs: DataFrame, labels: DataFrame, max_rows: int) -> DataFrame:
    """Texts and labels of at most ``max_rows`` labelled documents, chosen by a
    hash of their id, so every run learns from the same ones."""
    chosen = (labels.where("toxic is not null and doc_id is not null").select("doc_id", "toxic")
              .orderBy(F.xxhash64("doc_id"), "doc_id", "toxic").limit(max_rows))
    return materialize(docs.where("text is not null").select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
                       .select("text", "toxic"), "severity-sample")


def document_toxicity(spark: SparkSession, data_dir: str, max_labelled: int = 8000) -> DataFrame:
    """Grade the toxicity of every document, with a model learned from at most
    ``max_labelled`` labelled documents."""
    docs = documents(spark, data_dir)
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    return score_severity(docs, learn_severity(labelled_sample(docs, labels, max_labelled)))
