"""Text quality by ordinal regression with cumulative links on graded ratings.

One set of weights over hashed words places a text on a line; ordered thresholds cut the line into
grades: ``P(grade >= k) = sigmoid(position - threshold_k)``.  A text thus has an expected grade and a
tail probability for every grade.  Besides each distinct word, the marks inside it (symbols and
digits, without letters) count as a feature.  The weights are fitted on the driver from a bounded
sample of rated texts.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticktally.llm.language_crf import Words
from ticktally.llm.samples import hashed_sample
from ticktally.llm.shingles import mix, text_blocks

#: Rated texts that the regression learns from; a bound on the driver's work, whatever the corpus.
SAMPLE_TEXTS = 4000
FEATURE_BITS = 18


def text_features(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Feature numbers of each text's distinct words and marks, their values, and how many each text has."""
    words = Words(texts)
    doc = np.repeat(np.arange(len(texts), dtype=np.uint64), words.lengths)
    out, owner = [], []
    for codes in (words.hashes, words.marks()):
        pairs = np.unique(doc << np.uint64(FEATURE_BITS) | (mix(codes) >> np.uint64(64 - FEATURE_BITS))[words.number]) if len(doc) else np.zeros(0, np.uint64)
        out.append(pairs)
    pairs = np.unique(np.concatenate(out))
    owner = (pairs >> np.uint64(FEATURE_BITS)).astype(np.int64)
    count = np.bincount(owner, minlength=len(texts))
    return (pairs & np.uint64((1 << FEATURE_BITS) - 1)).astype(np.int64), (1 / np.sqrt(np.maximum(count, 1)))[owner], count


def _sigmoid(x):
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


class GradeModel:
    """Feature weights and ascending thresholds; grades run from 0 to the number of thresholds."""

    def __init__(self, weights: np.ndarray, thresholds: np.ndarray):
        self.weights, self.thresholds = weights, thresholds

    def positions(self, texts: list[str | None]) -> np.ndarray:
        features, value, count = text_features(texts)
        return np.bincount(np.repeat(np.arange(len(texts)), count), self.weights[features] * value, len(texts))

    def tails(self, texts: list[str | None]) -> np.ndarray:
        """P(grade >= k) for k = 1 and over."""
        return _sigmoid(self.positions(texts)[:, None] - self.thresholds)


def train(texts: list[str | None], grades: list[int], passes: int = 150, decay: float = 0.02) -> GradeModel | None:
    """Maximum likelihood by adaptive gradient steps; None without two different grades."""
    grade = np.asarray(grades, np.int64)
    if not len(grade) or grade.max() == grade.min():
        return None
    features, value, count = text_features(texts)
    owner = np.repeat(np.arange(len(texts)), count)
    levels = np.arange(1, grade.max() + 1)
    share = np.clip([(grade >= k).mean() for k in levels], 1e-3, 1 - 1e-3)
    weights, thresholds = np.zeros(1 << FEATURE_BITS), np.sort(np.log(1 / share - 1))
    squares, cut_squares = np.full_like(weights, 1e-6), np.full(len(levels), 1e-6)
    edge = np.full((len(grade), 1), np.inf)
    for _ in range(passes):
        position = np.bincount(owner, weights[features] * value, len(texts))
        cuts = np.hstack((-edge, np.tile(thresholds, (len(grade), 1)), edge))
        below, above = (np.take_along_axis(cuts, at[:, None], 1)[:, 0] for at in (grade, grade + 1))
        low, high = _sigmoid(position - below), _sigmoid(position - above)
        # d log(low - high) / d position = 1 - low - high
        slope = 1 - low - high
        step = np.bincount(features, slope[owner] * value, 1 << FEATURE_BITS) - decay * weights
        squares += step ** 2
        weights += 0.5 * step / np.sqrt(squares)
        inside = np.maximum(low - high, 1e-9)
        cut = np.array([(high * (1 - high) / inside)[grade == k - 1].sum() - (low * (1 - low) / inside)[grade == k].sum() for k in levels])
        cut_squares += cut ** 2
        thresholds = np.maximum.accumulate(thresholds + 0.1 * cut / np.sqrt(cut_squares))
    return GradeModel(weights, thresholds)


def fit(rated: DataFrame, sample_texts: int = SAMPLE_TEXTS) -> GradeModel | None:
    """A model from at most ``sample_texts`` rows of ``rated(doc_id, text, grade)``, chosen by a hash of the id; null grades are skipped."""
    graded = rated.where("grade is not null").select("doc_id", "text", F.col("grade").cast("int").alias("grade"))
    rows = hashed_sample(graded, sample_texts, "grade")
    return train([r.text for r in rows], [r.grade for r in rows])


def grade_texts(docs: DataFrame, model: GradeModel | None, least: int = 1) -> DataFrame:
    """``docs`` with ``expected_grade``, ``tail_probability`` (of grade ``least`` or more) and ``selected`` (that is at least even).

    A null or empty text stands at position 0.  Without a model all three are null.  Columns of
    these names are replaced.
    """
    docs = docs.drop("expected_grade", "tail_probability", "selected")
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def predict(batches):
        for batch in batches:
            if shared.value is None:
                found = [pa.nulls(batch.num_rows, t) for t in (pa.float64(), pa.float64(), pa.bool_())]
            else:
                texts = batch.column("text").to_pylist()
                tails = np.concatenate([shared.value.tails(block) for block in text_blocks(texts)] or [np.zeros((0, len(shared.value.thresholds)))])
                tail = tails[:, least - 1]
                found = [pa.array(tails.sum(1)), pa.array(tail), pa.array(tail >= 0.5)]
            yield pa.RecordBatch.from_arrays([*batch.columns, *found], names=[*batch.schema.names, "expected_grade", "tail_probability", "selected"])

    return docs.mapInArrow(predict, ", ".join(f"`{n}` {t}" for n, t in docs.dtypes) + ", expected_grade double, tail_probability double, selected boolean")
