"""Learned text quality: documents ranked by pairwise preferences.

A Bradley-Terry model scores each document so that, of a good and a bad one,
the good one wins: logistic loss on the difference of their features, over all
pairs of a good and a bad labelled document.  The threshold is the quantile of
their scores below which the share of bad labels lies.
Features describe how a text is written, not what it says or where it is from.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from operator import eq

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storeys.llm.running import running_totals
from storeys.llm.text import stored

PENALTY = 1e-3
# Newton steps at most, and the change of the weights below which they end.
STEPS = 25
SETTLED = 1e-3
# Documents whose scores round to the same bin are compared with others as one.
BINS_PER_UNIT = 10
LAST_BIN = 500
# Features are multiples of this, so that sums of their products over hundreds of
# millions of documents are exact, in whatever order they are added.
GRAIN = 2.0 ** -12

# The score that a document at the threshold gets.
THRESHOLD = 0.3

_CAPITALS = bytes(range(ord("A"), ord("Z") + 1))
_DIGITS = b"0123456789"
_SYMBOLS = b"#*$%&|<>@^~=_{}[]\\/+"
_EXCITED = b"!?"
_STOPS = b".,;:"


def features(text: str | None) -> list[float]:
    """Shares of capitals, digits and marks, repetition, and word length; an
    empty or null text counts as one word without letters."""
    raw = (text or "").encode("utf-8", "surrogatepass")
    words = raw.split() or [b""]
    rows = raw.split(b"\n")
    size, count = max(len(raw), 1), len(words)

    def share(marks: bytes) -> float:
        return (len(raw) - len(raw.translate(None, marks))) / size

    found = [
        *(share(marks) ** 0.5 for marks in (_CAPITALS, _DIGITS, _SYMBOLS, _EXCITED, _STOPS)),
        len(set(words)) / count,
        sum(map(eq, words, words[1:])) / count,
        1 - len(set(rows)) / len(rows),
        min(size / count, 20.0) / 10,
        np.log1p(count) / 10,
    ]
    return [round(float(x) / GRAIN) * GRAIN for x in found]


N_FEATURES = len(features(""))
# The pairs of features whose products are summed up, each once.
_ONE, _OTHER = np.triu_indices(N_FEATURES)


def _weighed(found: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """The raw score of each row; alike for equal rows, whatever rows are beside them."""
    return (found * weights).sum(axis=1)


@dataclass(frozen=True)
class QualityModel:
    """Weights of the features and the raw score at the threshold."""

    weights: np.ndarray
    threshold: float

    def scores(self, texts: list[str | None]) -> np.ndarray:
        """Scores from 0 to 1, :data:`THRESHOLD` for a text at the threshold."""
        if not texts:
            return np.empty(0)
        raw = _weighed(np.array([features(t) for t in texts]), self.weights) - self.threshold
        return 1 / (1 + np.exp(-np.clip(raw + np.log(THRESHOLD / (1 - THRESHOLD)), -500, 500)))

    def score(self, text: Column) -> Column:
        """The score of a text column."""
        @F.pandas_udf("double")
        def run(texts: pd.Series) -> pd.Series:
            return pd.Series(self.scores(texts.tolist()))

        return run(text)


@dataclass(frozen=True)
class _Bins:
    """Documents of one class by score: their number, and the sums of their
    features and of the products of these."""

    count: np.ndarray
    sums: np.ndarray
    products: np.ndarray


def _binned(rows: DataFrame, weights: np.ndarray, middle: float) -> tuple[_Bins, _Bins]:
    """The good and the bad documents of ``rows`` by score, counted from ``middle``."""
    names = [f"s{i}" for i in range(1 + N_FEATURES + len(_ONE))]

    def summed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                x = np.stack(batch["features"].to_numpy())
                place = np.rint((_weighed(x, weights) - middle) * BINS_PER_UNIT).clip(-LAST_BIN, LAST_BIN)
                terms = pd.DataFrame(np.column_stack([np.ones(len(x)), x, x[:, _ONE] * x[:, _OTHER]]), columns=names)
                yield terms.groupby([batch["quality"].to_numpy(), place.astype(int)]).sum().rename_axis(
                    ["quality", "bin"]).reset_index()

    schema = "quality int, bin int, " + ", ".join(f"{n} double" for n in names)
    # At most one row for each class and bin.
    totals = rows.mapInPandas(summed, schema).groupBy("quality", "bin").agg(*[F.sum(n).alias(n) for n in names]).toPandas()
    totals = totals.sort_values(["quality", "bin"])

    def of(quality: int) -> _Bins:
        found = totals.loc[totals["quality"] == quality, names].to_numpy(dtype=float)
        products = np.zeros((len(found), N_FEATURES, N_FEATURES))
        products[:, _ONE, _OTHER] = products[:, _OTHER, _ONE] = found[:, 1 + N_FEATURES:]
        return _Bins(found[:, 0], found[:, 1:1 + N_FEATURES], products)

    return of(1), of(0)


def _slope_and_curve(good: _Bins, bad: _Bins, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First and second derivative of the mean loss over all pairs of a good and a bad document."""
    means = [(c.sums / c.count[:, None]) @ weights for c in (good, bad)]
    lost = 1 / (1 + np.exp(np.clip(means[0][:, None] - means[1], -500, 500)))
    bend = lost * (1 - lost)
    crossed = good.sums.T @ bend @ bad.sums
    slope = (good.count @ lost) @ bad.sums - (lost @ bad.count) @ good.sums
    curve = (np.tensordot(bend @ bad.count, good.products, 1) + np.tensordot(good.count @ bend, bad.products, 1)
             - crossed - crossed.T)
    pairs = good.count.sum() * bad.count.sum()
    return slope / pairs, curve / pairs


def _threshold(rows: DataFrame, weights: np.ndarray, n_bad: int) -> float:
    """The middle between the ``n_bad`` lowest scores and the others."""
    @F.pandas_udf("double")
    def raw(found: pd.Series) -> pd.Series:
        return pd.Series(_weighed(np.stack(found.to_numpy()), weights) if len(found) else [], dtype=float)

    scores = rows.select(raw("features").alias("score")).groupBy("score").agg(F.count(F.lit(1)).alias("n"))
    last_below = F.col("before").between(n_bad - F.col("n"), n_bad - 1)
    first_above = F.col("before").between(n_bad + 1 - F.col("n"), n_bad)
    ends = running_totals(scores, "n", ["score"]).where(last_below | first_above).agg(F.min("score"), F.max("score")).first()
    return (ends[0] + ends[1]) / 2


def fit(docs: DataFrame, labels: DataFrame, doc_id: str = "doc_id", text: str = "text") -> QualityModel:
    """Fit on every labelled document.

    ``labels`` has two columns, the id and a quality of 0 or 1.  The features of
    the labelled documents are written once; each Newton step then reads them and
    gathers sums by score, from which the loss over all pairs follows.

    Without both classes there is nothing to prefer: every document then scores
    alike, above the threshold unless only bad ones are known.
    """
    @F.pandas_udf("array<double>")
    def described(texts: pd.Series) -> pd.Series:
        return texts.map(features)

    known = labels.toDF("_id", "quality").where("_id IS NOT NULL AND quality IN (0, 1)").select(
        "_id", F.col("quality").cast("int").alias("quality")).distinct()
    # An id counts once, however often its row comes.
    rows = stored(
        docs.select(F.col(doc_id).alias("_id"), described(F.col(text)).alias("features")).join(known, "_id")
        .groupBy("_id", "quality").agg(F.min("features").alias("features")).select("quality", "features"),
        "labelled-features")

    weights = np.zeros(N_FEATURES)
    good, bad = _binned(rows, weights, 0.0)
    if not len(good.count) or not len(bad.count):
        return QualityModel(weights, 1.0 if len(bad.count) else -1.0)
    n_bad = int(bad.count.sum())
    n = n_bad + good.count.sum()
    mean = (good.sums.sum(axis=0) + bad.sums.sum(axis=0)) / n
    squares = np.diagonal(good.products.sum(axis=0) + bad.products.sum(axis=0)) / n
    # Weights are held small in units of the features' spread.
    scale = np.sqrt(np.maximum(squares - mean ** 2, 0)) + 1e-3
    for step in range(STEPS):
        if step:
            good, bad = _binned(rows, weights, float(mean @ weights))
        slope, curve = _slope_and_curve(good, bad, weights)
        change = np.linalg.solve(
            curve / np.outer(scale, scale) + PENALTY * np.eye(N_FEATURES), slope / scale + PENALTY * weights * scale)
        weights = weights - change / scale
        if np.abs(change).max() < SETTLED:
            break
    return QualityModel(weights, _threshold(rows, weights, n_bad))
