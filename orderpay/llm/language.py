"""Language identification by averaged subword embeddings and a linear softmax.

A text is the average of the embeddings of its hashed letter sequences.
Embeddings and softmax are learned together by stochastic gradient descent in
numpy, on a bounded sample of each language.  Since both are linear, each hash bucket finally
has one score per language, and a whole text costs one look-up per letter.

Scores are calibrated on sampled texts that were not learned from, and a text whose
best language is not likely enough is marked as rejected.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LANGUAGE_ROWS, SAMPLE_ROWS = 1_000, 20_000
MAX_BROADCAST_LANGUAGES = 100_000
BUCKETS = 1 << 14
SIZE = 16
EPOCHS, BATCH = 5, 64
WANTED_PRECISION = 0.99


def subword_counts(text: str) -> np.ndarray:
    """How often each bucket occurs among the sequences of three and four bytes."""
    raw = np.frombuffer(f" {text.lower()} ".encode("utf-8", "surrogatepass"), np.uint8).astype(
        np.uint32)
    raw = np.where((raw < 65), 32, raw)  # digits and most marks separate words
    three = raw[:-2] | raw[1:-1] << 8 | raw[2:] << 16
    four = three[:-1] | raw[3:] << 24
    hashed = np.concatenate([three * np.uint32(2654435761), four * np.uint32(2246822519)])
    return np.bincount(hashed >> 18, minlength=BUCKETS)


def _softmax(scores: np.ndarray) -> np.ndarray:
    likely = np.exp(scores - scores.max(axis=-1, keepdims=True))
    return likely / likely.sum(axis=-1, keepdims=True)


@dataclass(frozen=True)
class LanguageModel:
    """``table`` has a score per bucket and language; ``offset`` one per language."""

    languages: tuple[str, ...]
    table: np.ndarray
    offset: np.ndarray
    sharpness: float
    threshold: float

    def probabilities(self, counts: np.ndarray) -> np.ndarray:
        used = np.flatnonzero(counts)
        mean = counts[used] @ self.table[used] / max(counts.sum(), 1)
        return _softmax(self.sharpness * (mean + self.offset))


def _dense(features: list[tuple[np.ndarray, np.ndarray]], rows: np.ndarray) -> np.ndarray:
    x = np.zeros((len(rows), BUCKETS), np.float32)
    for k, i in enumerate(rows):
        x[k, features[i][0]] = features[i][1]
    return x


def fit(features: list[tuple[np.ndarray, np.ndarray]], targets: np.ndarray,
        languages: tuple[str, ...], *, seed: int = 7) -> LanguageModel:
    """Learn from texts given as (buckets, shares); every fifth of a language only calibrates."""
    rng = np.random.default_rng(seed)
    weights = [rng.normal(0, 0.1, (BUCKETS, SIZE)).astype(np.float32),
               rng.normal(0, 0.1, (SIZE, len(languages))).astype(np.float32),
               np.zeros(len(languages), np.float32)]
    squares = [np.full_like(w, 1e-8) for w in weights]
    held = pd.Series(targets).groupby(targets).cumcount().to_numpy() % 5 == 4
    learned = np.flatnonzero(~held)
    for epoch in range(EPOCHS):
        for batch in np.array_split(rng.permutation(learned), -(-len(learned) // BATCH)):
            x = _dense(features, batch)
            mean = x @ weights[0]
            error = _softmax(mean @ weights[1] + weights[2])
            error[np.arange(len(batch)), targets[batch]] -= 1
            error /= len(batch)
            slopes = [x.T @ (error @ weights[1].T), mean.T @ error, error.sum(axis=0)]
            for w, g, seen in zip(weights, slopes, squares, strict=True):
                seen += g * g  # each weight's step shrinks with its own past slopes
                w -= 0.1 * g / np.sqrt(seen)
    table, offset = weights[0] @ weights[1], weights[2]
    check = np.flatnonzero(held) if held.any() else learned
    raw = np.stack([features[i][1] @ table[features[i][0]] + offset for i in check])

    def likely(sharpness: float) -> np.ndarray:
        return _softmax(sharpness * raw)

    true = np.arange(len(check)), targets[check]
    sharpness = min(np.geomspace(0.1, 20, 40),
                    key=lambda s: -np.log(likely(s)[true] + 1e-6).mean())
    best = likely(sharpness).max(axis=1)
    right = raw.argmax(axis=1) == targets[check]
    order = np.argsort(-best)
    precision = np.cumsum(right[order]) / np.arange(1, len(order) + 1)
    enough = np.flatnonzero(precision >= WANTED_PRECISION)
    threshold = float(best[order[enough[-1]]]) if len(enough) else 1.0
    return LanguageModel(languages, table.astype(np.float32), offset.astype(np.float32),
                         float(sharpness), threshold)


def train(docs: DataFrame, *, id: str = "doc_id", text: str = "text", lang: str = "lang",
          language_rows: int = LANGUAGE_ROWS, sample_rows: int = SAMPLE_ROWS) -> LanguageModel | None:
    """Learn every value of ``lang`` from about ``language_rows`` whole texts of each.

    A language with fewer texts is learned from all of them, however rare it is.
    All languages together have about ``sample_rows`` texts at most, in equal parts.
    Rows without a language or text are left out.  None if none is left.
    """
    usable = docs.where(F.col(lang).isNotNull() & F.col(text).isNotNull()).select(id, text, lang)
    sizes = usable.groupBy(F.col(lang).alias("_lang")).agg(F.count(F.lit(1)).alias("_size"))
    languages_found = sizes.count()
    rows = min(language_rows, sample_rows / max(1, languages_found))
    if languages_found <= MAX_BROADCAST_LANGUAGES:
        sizes = F.broadcast(sizes)  # otherwise all texts of a language would meet in one task
    drawn = F.pmod(F.xxhash64(F.lit("sample"), F.col(id), F.col(text)), F.lit(10**12)) / 10**12

    @F.pandas_udf("buckets array<int>, shares array<float>")
    def features(texts: pd.Series) -> pd.DataFrame:
        found = [subword_counts(t) for t in texts]
        used = [np.flatnonzero(c) for c in found]
        return pd.DataFrame({"buckets": used,
                             "shares": [c[u] / max(c.sum(), 1) for c, u in zip(found, used,
                                                                               strict=True)]})

    sample = (
        usable.join(sizes, F.col(lang) == F.col("_lang"))
        .where(drawn * F.col("_size") < rows)
        .select(F.col(id).alias("id"), F.col(lang).alias("lang"), features(text).alias("f"))
        .select("id", "lang", "f.*").toPandas().sort_values("id", kind="stable")
    )
    if sample.empty:
        return None
    targets, languages = pd.factorize(sample["lang"], sort=True)
    return fit(list(zip(sample["buckets"], sample["shares"], strict=True)), targets,
               tuple(languages))


def with_language(docs: DataFrame, model: LanguageModel | None, *, text: str = "text",
                  name: str = "language") -> DataFrame:
    """Add the struct column ``name``: ``lang``, ``score`` (0 to 1) and ``accepted``.

    ``lang`` is the likeliest learned language.  It is ``und``, with score 0,
    for a null text, for one without a letter, and where nothing was learned.  Of
    equally likely languages the first in the order of their names counts.  A column
    called ``name`` is replaced.
    """
    @F.pandas_udf("lang string, score double, accepted boolean")
    def identify(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for t in texts:
            if model is None or t is None or not any(map(str.isalpha, t)):
                rows.append(("und", 0.0, False))
                continue
            likely = model.probabilities(subword_counts(t))
            best = int(likely.argmax())
            rows.append((model.languages[best], float(likely[best]),
                         bool(likely[best] >= model.threshold)))
        return pd.DataFrame(rows, columns=["lang", "score", "accepted"])

    return docs.withColumn(name, identify(F.col(text)))
