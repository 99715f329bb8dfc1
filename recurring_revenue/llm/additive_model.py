"""Quality classifier: a generalised additive model with pairwise interactions.

Boosting visits the features in turn. Each visit fits a shallow tree on one
feature alone and adds it to that feature's table of values by bin; afterwards
pairs of features are visited in the same way. The score of a document is the
sum of its table entries, put through the logistic function, so every part of
a score can be read from a table.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recurring_revenue.llm.batches import carried, text_slices, texts_of
from recurring_revenue.llm.text_stats import COUNTS, counts_of, with_text_counts

BINS = 32
PAIR_BINS = 8
# Pull of every leaf towards zero, in units of rows times variance.
SHRINKAGE = 1.0


def text_features(counts: np.ndarray) -> np.ndarray:
    """Features for each row of text counts: length, average lengths, and
    shares of kinds of characters and of repeated parts. None depends on
    language, source or id."""
    of = dict(zip(COUNTS, counts.T.astype(np.float64)))
    words, chars, lines = (np.maximum(of[n], 1) for n in ("n_words", "word_chars", "n_lines"))
    features = [np.log1p(of["n_words"]), of["word_chars"] / words, np.log1p(of["n_words"] / lines)]
    features += [of[n] / chars for n in ("n_symbols", "n_upper", "n_digits", "n_marks")]
    features += [of["n_distinct"] / words, of["n_repeat_words"] / words, of["n_dup_lines"] / lines]
    return np.column_stack(features)


@dataclass(frozen=True)
class AdditiveModel:
    """Cut points and tables of a fitted model, all of fixed size."""

    intercept: float
    cuts: list[np.ndarray]
    tables: list[np.ndarray]
    pairs: list[tuple[int, int]]
    pair_tables: list[np.ndarray]

    def bins(self, features: np.ndarray) -> np.ndarray:
        return np.stack([np.searchsorted(c, x, side="right") for c, x in zip(self.cuts, features.T)])

    def score(self, features: np.ndarray) -> np.ndarray:
        """Probability of label 1 for each row of features."""
        bins = self.bins(features)
        total = np.full(len(features), self.intercept)
        for table, b in zip(self.tables, bins):
            total += table[b]
        coarse = bins * PAIR_BINS // BINS
        for table, (i, j) in zip(self.pair_tables, self.pairs):
            total += table[coarse[i], coarse[j]]
        return 1 / (1 + np.exp(-total))


def _tree(gradient: np.ndarray, weight: np.ndarray, depth: int = 2) -> np.ndarray:
    """Values by bin of a tree with 2**depth leaves at most: each cut is the
    one that lowers the loss most, each leaf takes one Newton step."""
    values = np.full(len(gradient), gradient.sum() / (weight.sum() + SHRINKAGE))
    if depth and len(gradient) > 1:
        g, w = np.cumsum(gradient), np.cumsum(weight)
        left, right = g[:-1] ** 2 / (w[:-1] + SHRINKAGE), (g[-1] - g[:-1]) ** 2 / (w[-1] - w[:-1] + SHRINKAGE)
        cut = int(np.argmax(left + right)) + 1
        if (left + right)[cut - 1] > g[-1] ** 2 / (w[-1] + SHRINKAGE) + 1e-9:
            values[:cut] = _tree(gradient[:cut], weight[:cut], depth - 1)
            values[cut:] = _tree(gradient[cut:], weight[cut:], depth - 1)
    return values


def _quadrants(gradient: np.ndarray, weight: np.ndarray) -> tuple[np.ndarray, float]:
    """The best tree with one cut on each of two features, and its gain."""
    g = np.pad(gradient.cumsum(0).cumsum(1), ((1, 0), (1, 0)))
    w = np.pad(weight.cumsum(0).cumsum(1), ((1, 0), (1, 0)))
    best, found = (0.0, 1, 1), None
    for i in range(1, PAIR_BINS):
        for j in range(1, PAIR_BINS):
            parts = np.array(
                [[m[i, j], m[i, -1] - m[i, j], m[-1, j] - m[i, j], m[-1, -1] - m[i, -1] - m[-1, j] + m[i, j]] for m in (g, w)]
            )
            gain = float((parts[0] ** 2 / (parts[1] + SHRINKAGE)).sum())
            if gain > best[0]:
                best, found = (gain, i, j), parts[0] / (parts[1] + SHRINKAGE)
    values = np.zeros((PAIR_BINS, PAIR_BINS))
    if found is not None:
        _, i, j = best
        values[:i, :j], values[:i, j:], values[i:, :j], values[i:, j:] = found
    return values, best[0]


def fit_additive(
    features: np.ndarray, labels: np.ndarray, rounds: int = 150, pair_rounds: int = 30, n_pairs: int = 4, rate: float = 0.2
) -> AdditiveModel:
    """Fit to rows of features and labels 0 or 1. With labels of one kind or
    none, the score is nearly constant."""
    quantiles = np.linspace(0, 1, BINS + 1)[1:-1]
    cuts = [np.unique(np.quantile(x, quantiles)) if len(x) else np.zeros(0) for x in features.T]
    intercept = float(np.log((labels.sum() + 0.5) / (len(labels) - labels.sum() + 0.5)))
    model = AdditiveModel(intercept, cuts, [np.zeros(BINS) for _ in cuts], [], [])
    bins = model.bins(features)
    total = np.full(len(labels), intercept)

    def slopes() -> tuple[np.ndarray, np.ndarray]:
        p = 1 / (1 + np.exp(-total))
        return labels - p, p * (1 - p)

    for _ in range(rounds):
        for b, table in zip(bins, model.tables):
            residual, variance = slopes()
            step = rate * _tree(np.bincount(b, residual, BINS), np.bincount(b, variance, BINS))
            table += step
            total += step[b]

    coarse = bins * PAIR_BINS // BINS
    cells = {(i, j): coarse[i] * PAIR_BINS + coarse[j] for i, j in combinations(range(len(cuts)), 2)}

    def pair_tree(pair: tuple[int, int]) -> tuple[np.ndarray, float]:
        sums = [np.bincount(cells[pair], s, PAIR_BINS**2).reshape(PAIR_BINS, PAIR_BINS) for s in slopes()]
        return _quadrants(*sums)

    model.pairs.extend(sorted(cells, key=lambda pair: -pair_tree(pair)[1])[:n_pairs])
    model.pair_tables.extend(np.zeros((PAIR_BINS, PAIR_BINS)) for _ in model.pairs)
    for _ in range(pair_rounds):
        for pair, table in zip(model.pairs, model.pair_tables):
            step = rate * pair_tree(pair)[0]
            table += step
            total += step.ravel()[cells[pair]]
    return model


def fit_quality(
    docs: DataFrame,
    labels: DataFrame,
    max_rows: int = 50_000,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "quality",
) -> AdditiveModel:
    """Fit to at most `max_rows` labelled documents, taken in the order of a
    hash of their ids. Rows labelled neither 0 nor 1 are not used."""
    chosen = (
        labels.where(F.col(label_col).isin(0, 1))
        .select(F.col(id_col).alias("labelled_id"), F.col(label_col).alias("label"))
        .orderBy(F.xxhash64("labelled_id"), "labelled_id")
        .limit(max_rows)
    )
    sample = docs.join(F.broadcast(chosen), F.col(id_col) == F.col("labelled_id"))
    rows = with_text_counts(sample, id_col, text_col, keep=("label",)).select("label", *COUNTS)
    counts = rows.toPandas().to_numpy(np.int64)  # max_rows small rows at most
    return fit_additive(text_features(counts[:, 1:]), counts[:, 0].astype(np.float64))


def score_quality(
    docs: DataFrame, model: AdditiveModel, id_col: str = "doc_id", text_col: str = "text", keep: tuple[str, ...] = ()
) -> DataFrame:
    """The id column, the `keep` columns and score (0 to 1, higher for label 1)
    of every whole text. Missing and empty texts are scored like any others,
    from counts of zero."""
    names = [id_col, *(c for c in keep if c not in (id_col, text_col)), text_col]

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, len(names) - 1):
            scores = model.score(text_features(counts_of(texts_of(batch, len(names) - 1))))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(scores)], [*names, "score"])

    scored = docs.select(*names).mapInArrow(score, carried(docs, names) + ", score double")
    return scored if text_col in keep else scored.drop(text_col)
