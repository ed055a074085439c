"""Toxicity scores learned from confirmed toxic examples and unlabelled text.

Only positive labels are trusted.  The unlabelled texts hold toxic ones too, in
the share given by the class prior, and the risk estimator takes their part
off the negative risk.  Where that would drive the negative risk below zero,
which is overfitting, the step is reversed (non-negative correction).
"""

from __future__ import annotations

import string
import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelcast.llm.texts import values

SLOTS = 1 << 20
# Only words whose share of texts differs by this many standard errors carry weight.
MIN_DEVIATION = 4.0
DECAY = 1e-5
# Confirmed examples used for training.
MAX_TOXIC = 6000


def word_slots(text: str | None) -> list[int]:
    """The hashed distinct words of a text, lower-cased, without surrounding punctuation."""
    words = {w.strip(string.punctuation) for w in set((text or "").lower().split())}
    return sorted({zlib.crc32(w.encode()) % SLOTS for w in words if w})


def sample_slots(texts: DataFrame, size: int, id_col: str, text_col: str) -> list[np.ndarray]:
    """The distinct word sets of the ``size`` rows with the least hashes of their id."""

    @F.arrow_udf("array<int>")
    def slots(column: pa.Array) -> pa.Array:
        return pa.array([word_slots(t) for t in values(column)], pa.list_(pa.int32()))

    # Only the hashes are sorted; the texts are read where they lie.
    place = F.xxhash64(id_col)
    last = texts.select(place.alias("h")).orderBy("h").limit(size).agg(F.max("h")).first()[0]
    chosen = texts.where(place <= F.lit(last))
    found = chosen.select(slots(text_col).alias("slots")).toArrow()["slots"].to_pylist()[:size]
    return [np.array(s, np.int64) for s in {tuple(s) for s in found}]


class ToxicityModel:
    """Linear classifiers over word presence; the score is their mean probability."""

    def __init__(self, slots: np.ndarray, weights: np.ndarray, bias: np.ndarray):
        self.slots, self.weights, self.bias = slots, weights, bias

    def score(self, text: Column) -> Column:
        """The probability, 0 to 1, that a text is toxic; a null or empty text gets the score of no words."""
        place = {int(s): i for i, s in enumerate(self.slots)}
        weights, bias = self.weights, self.bias

        @F.arrow_udf("double")
        def toxic(texts: pa.Array) -> pa.Array:
            scores = []
            for t in values(texts):
                at = [place[s] for s in word_slots(t) if s in place]
                scores.append(float(_sigmoid(weights[at].sum(0) + bias).mean()))
            return pa.array(scores, pa.float64())

        return toxic(text)


def train_toxicity(
    toxic: DataFrame,
    unlabelled: DataFrame,
    prior: float,
    max_toxic: int = MAX_TOXIC,
    max_unlabelled: int = 18000,
    classifiers: int = 3,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> ToxicityModel:
    """Fit the classifiers on at most ``max_toxic`` confirmed and ``max_unlabelled`` unlabelled texts.

    ``prior`` is the share of toxic texts among the unlabelled.  Equal texts
    count once.  Each classifier sees its own part of the unlabelled texts.
    Without confirmed examples every text gets the prior as its score.
    """
    positive = sample_slots(toxic, max_toxic, id_col, text_col)
    other = sample_slots(unlabelled, max_unlabelled, id_col, text_col)
    prior = min(max(prior, 1e-4), 1 - 1e-4)
    base = np.log(prior / (1 - prior))
    if not positive or len(other) < classifiers:
        return ToxicityModel(np.empty(0, np.int64), np.zeros((0, 1)), np.array([base]))
    slots = telling_slots(positive, other)
    place = np.full(SLOTS, -1)
    place[slots] = np.arange(len(slots))
    p, u = ([x[x >= 0] for x in (place[s] for s in group)] for group in (positive, other))
    order = np.random.default_rng(0).permutation(len(u))
    fits = [_fit(p, [u[i] for i in order[c::classifiers]], prior, len(slots), base) for c in range(classifiers)]
    return ToxicityModel(slots, np.stack([w for w, _ in fits], 1), np.array([b for _, b in fits]))


def telling_slots(positive: list[np.ndarray], other: list[np.ndarray]) -> np.ndarray:
    """The words that are clearly more or less common in the confirmed examples."""
    a, b = (np.bincount(np.concatenate(g), minlength=SLOTS) for g in (positive, other))
    n, m = len(positive), len(other)
    both = (a + b) / (n + m)
    error = np.sqrt(np.maximum(both * (1 - both), 1e-12) * (1 / n + 1 / m))
    return np.flatnonzero((np.abs(a / n - b / m) > MIN_DEVIATION * error) & (a + b >= 10))


def _fit(p: list, u: list, prior: float, n: int, bias: float, steps: int = 300) -> tuple[np.ndarray, float]:
    """Weights and bias of one classifier by Adam on the non-negative risk with logistic loss."""
    rows_p, rows_u = _rows(p, n), _rows(u, n)
    w, first, second = (np.zeros(n + 1) for _ in range(3))
    w[n] = bias
    for step in range(1, steps + 1):
        fp, fu = _sums(w, rows_p), _sums(w, rows_u)
        as_negative = np.logaddexp(0, fu).mean() - prior * np.logaddexp(0, fp).mean()
        g = _gradient(_sigmoid(fu) / len(u), rows_u, n) - prior * _gradient(_sigmoid(fp) / len(p), rows_p, n)
        if as_negative < 0:
            g = -g
        else:
            g -= prior * _gradient(_sigmoid(-fp) / len(p), rows_p, n)
        g[:n] += DECAY * w[:n]
        first = 0.9 * first + 0.1 * g
        second = 0.999 * second + 0.001 * g * g
        w = w - 0.05 * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.999**step)) + 1e-6)
    return w[:n], float(w[n])


def _rows(docs: list, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Document and slot of every word; slot ``n``, the bias, is in every document."""
    lengths = np.array([len(d) + 1 for d in docs])
    return np.repeat(np.arange(len(docs)), lengths), np.concatenate([x for d in docs for x in (d, [n])]).astype(np.int64)


def _sums(w: np.ndarray, rows: tuple) -> np.ndarray:
    return np.bincount(rows[0], w[rows[1]])


def _gradient(of_doc: np.ndarray, rows: tuple, n: int) -> np.ndarray:
    return np.bincount(rows[1], of_doc[rows[0]], minlength=n + 1)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -x))
