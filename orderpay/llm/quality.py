"""Quality classifier learned from trusted positives and unlabelled text.

Positive-unlabelled learning: the only labels are texts known to be good.  The
model minimises the non-negative unbiased risk, in which unlabelled text
stands for bad text after the share of good text among it, the class prior,
is taken out.  The classifier is a small network over figures that describe
how a text is written, not what it says.  It is fitted on a bounded sample and
then scores every whole text.
"""

from __future__ import annotations

from dataclasses import dataclass
from operator import eq

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SAMPLE_ROWS = 8_000  # of each kind, in expectation
HIDDEN = 16
STEPS, BATCH = 3_000, 256
DECAY = 3.0

# Classes of bytes: 0 lower case, 1 upper case, 2 digit, 3 white space,
# 4 sentence marks, 5 other ASCII marks, 6 control, 7 part of a non-ASCII character.
_CLASS = np.full(256, 7, np.uint8)
for _kind, _members in enumerate((
        range(97, 123), range(65, 91), range(48, 58), b" \t\n\r\v\f", b".,;:'\"?-()", range(33, 127),
        [*range(9), *range(14, 32), 127])):
    for _byte in _members:
        if _CLASS[_byte] == 7:
            _CLASS[_byte] = _kind


def text_figures(text: str | None) -> np.ndarray:
    """Figures about the whole text; an empty text has a row of its own kind."""
    raw = (text or "").encode("utf-8", "surrogatepass")
    words = raw.split()
    if not words:
        return np.r_[1.0, np.zeros(17)]
    kinds = _CLASS[np.frombuffer(raw, np.uint8)]
    share = np.bincount(kinds, minlength=8) / len(raw)
    lengths = np.diff(np.r_[-1, np.flatnonzero(kinds == 3), len(kinds)]) - 1
    lengths = np.bincount(np.minimum(lengths[lengths > 0], 40), minlength=41) / len(words)
    repeats = sum(map(eq, words, words[1:])) / len(words)
    lines = raw.split(b"\n")
    return np.r_[
        0.0, np.sqrt(share), repeats ** 0.5, len(set(words)) / len(words),
        np.log(len(words)), np.log(len(raw) / len(words)),
        1 - len(set(lines)) / len(lines),
        lengths[1], lengths[2:4].sum(), lengths[4:8].sum(), lengths[20:].sum(),
    ]


@dataclass(frozen=True)
class QualityModel:
    """Standardised figures, one hidden layer, one output."""

    centre: np.ndarray
    scale: np.ndarray
    hidden: np.ndarray
    output: np.ndarray

    def score(self, figures: np.ndarray) -> np.ndarray:
        """The probability of good quality, 0 to 1."""
        return _probability(self.output, _layer(self.hidden, (figures - self.centre) / self.scale))


def _with_one(x: np.ndarray) -> np.ndarray:
    return np.c_[x, np.ones(len(x))]


def _layer(weights: np.ndarray, x: np.ndarray) -> np.ndarray:
    return np.tanh(_with_one(x) @ weights)


def _probability(weights: np.ndarray, hidden: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(_with_one(hidden) @ weights, -30, 30)))


def class_prior(positive: np.ndarray, unlabelled: np.ndarray) -> float:
    """The share of good text among unlabelled text, from the scores of some first model.

    Hardly any bad text reaches the score that all but the lowest twentieth of
    the positives exceed.  So what lies above it is good text, less that twentieth.
    """
    level = np.quantile(positive, 0.05)
    return float(np.clip(np.mean(unlabelled >= level) / np.mean(positive >= level), 0.01, 0.99))


def fit(positive: np.ndarray, unlabelled: np.ndarray) -> QualityModel:
    """A first model ranks the texts; the class prior found with it serves the final one."""
    ranking = minimise_risk(positive, unlabelled, 0.5)
    return minimise_risk(positive, unlabelled,
                         class_prior(ranking.score(positive), ranking.score(unlabelled)))


def minimise_risk(positive: np.ndarray, unlabelled: np.ndarray, prior: float, *,
                  seed: int = 7) -> QualityModel:
    """Minimise ``prior * E_p[loss(+)] + max(0, E_u[loss(-)] - prior * E_p[loss(-)])``.

    The second term estimates the risk on bad text.  Where it falls below
    zero, the model has begun to fit the sample, and the step goes back up.
    """
    both = np.r_[positive, unlabelled]
    centre, scale = both.mean(axis=0), both.std(axis=0) + 1e-3
    positive, unlabelled = (positive - centre) / scale, (unlabelled - centre) / scale
    rng = np.random.default_rng(seed)
    weights = [rng.normal(0, 0.3, (both.shape[1] + 1, HIDDEN)), rng.normal(0, 0.3, HIDDEN + 1)]
    first = [np.zeros_like(w) for w in weights]
    second = [np.zeros_like(w) for w in weights]
    to_good = np.repeat([prior / BATCH, 0], BATCH)
    to_bad = np.repeat([-prior / BATCH, 1 / BATCH], BATCH)
    for step in range(1, STEPS + 1):
        x = np.r_[positive[rng.integers(len(positive), size=BATCH)],
                  unlabelled[rng.integers(len(unlabelled), size=BATCH)]]
        hidden = _layer(weights[0], x)
        p = _probability(weights[1], hidden)
        bad_risk = to_bad @ -np.log(np.maximum(1 - p, 1e-12))
        # Slope of each row's loss by its output: p - 1 for class +, p for class -.
        slope = to_good * (p - 1) + to_bad * p if bad_risk >= 0 else -to_bad * p
        back = np.outer(slope, weights[1][:-1]) * (1 - hidden ** 2)
        slopes = [_with_one(x).T @ back, _with_one(hidden).T @ slope]
        rate = 0.01 * (1 - step / (STEPS + 1))
        for w, g, m, v in zip(weights, slopes, first, second, strict=True):  # Adam
            g = g + DECAY / len(positive) * w  # the fewer texts, the simpler the model
            m += 0.1 * (g - m)
            v += 0.001 * (g * g - v)
            w -= rate * (m / (1 - 0.9 ** step)) / (np.sqrt(v / (1 - 0.999 ** step)) + 1e-8)
    return QualityModel(centre, scale, *weights)


def _share(id: str, rows: int, wanted: int) -> Column:
    """True for about ``wanted`` of ``rows`` rows, chosen by a hash of the id."""
    return F.pmod(F.xxhash64(F.lit("sample"), F.col(id)), F.lit(1_000_000)) < max(
        1, round(1e6 * min(1.0, wanted / max(rows, 1))))


def train(docs: DataFrame, labels: DataFrame, *, id: str = "doc_id", text: str = "text",
          label: str = "quality", sample_rows: int = SAMPLE_ROWS) -> QualityModel | None:
    """Learn from ``docs``, of which those with label 1 in ``labels`` are trusted.

    Other labels serve for nothing.  About ``sample_rows`` trusted texts and as many of all texts
    are used at most.  None if there is no trusted text.
    """
    @F.pandas_udf("array<double>")
    def figures_of(texts: pd.Series) -> pd.Series:
        return texts.map(text_figures)

    good = labels.where(F.col(label) == 1).select(id)
    trusted = good.where(_share(id, good.count(), sample_rows)).distinct()
    picked = docs.select(id, text)
    sample = picked.join(trusted, id, "left_semi").select(F.lit(True).alias("good"), text).unionByName(
        picked.where(_share(id, docs.count(), sample_rows)).select(F.lit(False).alias("good"), text))
    rows = sample.select("good", figures_of(text).alias("figures")).toPandas()
    good = rows["good"].to_numpy(bool)
    if good.all() or not good.any():
        return None
    figures = np.stack(rows["figures"])
    return fit(figures[good], figures[~good])


def with_quality(docs: DataFrame, model: QualityModel | None, *, text: str = "text",
                 name: str = "score") -> DataFrame:
    """Add the double column ``name``: the probability that each whole text is good.

    Null counts as empty, and empty texts are scored too.  Without a model
    every text scores 1, so that nothing is rejected on no evidence.
    """
    if model is None:
        return docs.withColumn(name, F.lit(1.0))

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        if not len(texts):
            return pd.Series([], dtype="float64")
        return pd.Series(model.score(np.stack([text_figures(t) for t in texts])))

    return docs.withColumn(name, score(F.col(text)))
