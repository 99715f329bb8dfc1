"""Toxicity: severity grades by cumulative-link ordinal regression.

Grades are ordered. One set of word weights gives a text its score, and the
grade thresholds cut the line of scores into as many parts as there are grades,
so all grades share the weights. Weights are kept sparse by a penalty on their
size: only words that tell grades apart carry any.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recurring_revenue.llm.batches import carried, text_slices, texts_of
from recurring_revenue.llm.storage import stored

WORD = re.compile(r"\w+")
# Beginnings of longer words that count as features, so that a stem is known
# with endings never seen.
STEMS = (4, 5)
# A word is typical of toxic texts if its share among them is this many times
# its share among others.
TYPICAL_RATIO = 10
# Grades above 0 that texts marked toxic are divided into.
TOXIC_GRADES = 3

# Standard deviations by which a word's texts must differ from others.
CHANCE = 4.0


def text_features(text: str) -> set[str]:
    """The different words of a text in lower case, and their stems."""
    words = set(WORD.findall(text.lower()))
    return words.union(*({w[:n] + "-" for w in words if len(w) > n} for n in STEMS))


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(x / 2))


@dataclass(frozen=True)
class SeverityModel:
    """`cutoff` is the score from which a text counts as toxic."""

    weights: dict[str, float]
    thresholds: np.ndarray
    cutoff: float

    def probabilities(self, scores: np.ndarray) -> np.ndarray:
        """A row of probabilities, one for each grade, for each score."""
        up_to = sigmoid(self.thresholds - scores[:, None])
        return np.diff(np.pad(up_to, ((0, 0), (1, 1)), constant_values=((0, 0), (0, 1))), axis=1)


def fit_ordinal(
    rows: np.ndarray,
    words: np.ndarray,
    grades: np.ndarray,
    n_words: int,
    n_grades: int,
    steps: int = 200,
    rate: float = 0.5,
    penalty: float = CHANCE,
) -> tuple[np.ndarray, np.ndarray]:
    """Weights and thresholds from texts with grades 0 to n_grades - 1. Text
    rows[i] contains word words[i].

    Each step follows the slope of the mean log likelihood, scaled by the
    slopes so far. In the first half, weights are shrunk, and a word gets one
    only if its texts differ from others by more than `penalty` standard
    deviations of what chance alone would give. The second half fits the words
    so chosen in longer steps and without shrinking them."""
    n = max(1, len(grades))
    up_to = (np.cumsum(np.bincount(grades, minlength=n_grades))[:-1] + 0.5) / (n + 1)
    thresholds = np.log(up_to / (1 - up_to)) + 1e-3 * np.arange(n_grades - 1)
    other = 1 - np.bincount(grades, minlength=n_grades).max() / n
    noise = penalty * np.sqrt(np.bincount(words, minlength=n_words) * max(other * (1 - other), 1 / n)) / n
    weights, seen, seen_thresholds = np.zeros(n_words), np.full(n_words, 1e-8), np.full(n_grades - 1, 1e-8)
    for step in range(2 * steps):
        if step == steps:
            chosen = weights != 0
            rows, words, noise = rows[chosen[words]], words[chosen[words]], np.zeros(n_words)
            rate *= 4
            seen, seen_thresholds = np.full(n_words, 1e-8), np.full(n_grades - 1, 1e-8)
        scores = np.bincount(rows, weights[words], n)[: len(grades)]
        edges = np.concatenate([[-np.inf], thresholds, [np.inf]])
        high, low = sigmoid(edges[grades + 1] - scores), sigmoid(edges[grades] - scores)
        part = np.maximum(high - low, 1e-12)
        slope = np.bincount(words, (high + low - 1)[rows], n_words) / n
        seen += slope**2
        size = rate / np.sqrt(seen)
        weights += size * slope
        weights = np.sign(weights) * np.maximum(np.abs(weights) - size * noise, 0)
        pull = np.bincount(grades, high * (1 - high) / part, n_grades)[:-1]
        pull = (pull - np.bincount(grades, low * (1 - low) / part, n_grades)[1:]) / n
        seen_thresholds += pull**2
        thresholds = np.maximum.accumulate(thresholds + 0.1 * pull / np.sqrt(seen_thresholds) + 1e-6 * np.arange(n_grades - 1))
    return weights, thresholds


def least_errors(scores: np.ndarray, toxic: np.ndarray, otherwise: float) -> float:
    """The score that divides toxic from other texts with the fewest errors,
    half-way between its neighbours; `otherwise` if all texts are of one kind
    or score alike."""
    values, place = np.unique(scores, return_inverse=True)
    if len(values) < 2 or toxic.all() or not toxic.any():
        return otherwise
    missed = np.cumsum(np.bincount(place, toxic))[:-1]
    false_alarms = (~toxic).sum() - np.cumsum(np.bincount(place, ~toxic))[:-1]
    best = int(np.argmin(missed + false_alarms))
    return float(values[best] + values[best + 1]) / 2


def severity_grades(rows: np.ndarray, words: np.ndarray, toxic: np.ndarray, n_words: int) -> np.ndarray:
    """Grades for texts that are only marked toxic or not: 0 if not, else 1 to
    3, a third of the toxic texts each, by how many different words and stems
    typical of toxic texts they contain."""
    n_toxic = int(toxic.sum())
    among_toxic = np.bincount(words, toxic[rows], n_words)
    among_others = np.bincount(words, minlength=n_words) - among_toxic
    ratio = (among_toxic / max(1, n_toxic)) / ((among_others + 1) / max(1, len(toxic) - n_toxic + 1))
    typical = np.bincount(rows, ratio[words] >= TYPICAL_RATIO, max(1, len(toxic)))[: len(toxic)]
    if not n_toxic:
        return toxic
    steps = np.quantile(typical[toxic > 0], np.arange(1, TOXIC_GRADES) / TOXIC_GRADES)
    return toxic * (1 + np.searchsorted(steps, typical, side="left"))


def fit_severity(
    docs: DataFrame,
    labels: DataFrame,
    max_rows: int = 20_000,
    min_documents: int = 5,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "toxic",
) -> SeverityModel:
    """Fit to at most `max_rows` labelled documents, taken in the order of a
    hash of their ids, and to all their words and stems that are spread between
    toxic and other ones more unevenly than by chance; others would get no
    weight anyway."""
    chosen = (
        labels.where(F.col(label_col) >= 0)
        .select(F.col(id_col).alias("labelled_id"), F.col(label_col).cast("int").alias("label"))
        .orderBy(F.xxhash64("labelled_id"), "labelled_id")
        .limit(max_rows)
    )
    sample = docs.join(F.broadcast(chosen), F.col(id_col) == F.col("labelled_id")).select("label", text_col)

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            words = [sorted(text_features(t)) for t in texts_of(batch)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(words, pa.list_(pa.string()))], ["label", "words"])

    sample = stored(sample.mapInArrow(split, "label int, words array<string>"), "labelled-words")
    total, toxic = sample.agg(F.count("*"), F.coalesce(F.count_if(F.col("label") > 0), F.lit(0))).first()
    rate = min(max(toxic, 1) / max(total, 1), 0.5)
    counts = sample.select("label", F.explode("words").alias("word")).groupBy("word")
    counts = counts.agg(F.count("*").alias("n"), F.count_if(F.col("label") > 0).alias("n_toxic"))
    spread = F.abs(F.col("n_toxic") - rate * F.col("n")) / F.sqrt(rate * (1 - rate) * F.col("n"))
    frequent = (
        counts.where(F.col("n") >= min_documents)
        .select("word", spread.alias("spread"))
        .where(F.col("spread") >= CHANCE)
        .orderBy(F.desc("spread"), "word")
    )
    vocabulary = [w for w, _ in frequent.collect()]
    number = {w: i for i, w in enumerate(vocabulary)}

    def numbers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            known = [[number[w] for w in ws if w in number] for ws in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(known, pa.list_(pa.int32()))], ["label", "words"])

    numbered = sample.mapInArrow(numbers, "label int, words array<int>").toPandas()
    marks = numbered["label"].to_numpy(np.int64)
    rows = np.repeat(np.arange(len(marks)), numbered["words"].map(len).to_numpy(np.int64))
    words = np.concatenate([np.zeros(0, np.int64), *numbered["words"]]).astype(np.int64)
    grades = marks if marks.max(initial=0) > 1 else severity_grades(rows, words, marks, len(vocabulary))
    n_grades = max(TOXIC_GRADES + 1, int(grades.max(initial=0)) + 1)
    weights, thresholds = fit_ordinal(rows, words, grades, len(vocabulary), n_grades)
    scores = np.bincount(rows, weights[words], max(1, len(grades)))[: len(grades)]
    cutoff = least_errors(scores, grades > 0, float(thresholds[0]))
    return SeverityModel({vocabulary[i]: float(weights[i]) for i in np.flatnonzero(weights)}, thresholds, cutoff)


def rate_toxicity(
    docs: DataFrame, model: SeverityModel, id_col: str = "doc_id", text_col: str = "text", keep: tuple[str, ...] = ()
) -> DataFrame:
    """The id column, the `keep` columns, and toxic, severity,
    expected_severity and p_toxic of every whole text.

    severity is the most likely grade, p_toxic the probability of any grade
    above 0, and toxic whether the score reaches the cutoff that best divided
    the labelled texts. Missing and empty texts score 0. Other columns are not
    read.
    """
    names = [id_col, *(c for c in keep if c not in (id_col, text_col)), text_col]
    schema = carried(docs, names)

    def rate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights = model.weights
        known = weights.keys()
        for batch in text_slices(batches, len(names) - 1):
            texts = texts_of(batch, len(names) - 1)
            scores = np.array([float(sum(map(weights.__getitem__, known & text_features(t)))) for t in texts])
            p = model.probabilities(scores)
            columns = [scores >= model.cutoff, p.argmax(axis=1).astype(np.int32), p @ np.arange(p.shape[1]), 1 - p[:, 0]]
            found = ["toxic", "severity", "expected_severity", "p_toxic"]
            yield pa.RecordBatch.from_arrays([*batch.columns, *map(pa.array, columns)], [*names, *found])

    schema += ", toxic boolean, severity int, expected_severity double, p_toxic double"
    rated = docs.select(*names).mapInArrow(rate, schema)
    return rated if text_col in keep else rated.drop(text_col)
