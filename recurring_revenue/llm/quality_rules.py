"""Quality rules whose cutoffs are certified on labelled documents.

A rule rejects documents in which some share, such as that of symbols, is
above a cutoff. In each stratum, the cutoffs of all rules are certified
together: they are used only if an exact binomial bound on labelled good
documents shows, at the stated confidence, that the rules reject at most the
allowed part of them in total. Joint cutoffs are tried in a sequence that only
gets stricter and is fixed by the other documents, bad or unlabelled. The first
that cannot be certified ends the search, so the length of the sequence needs
no correction; the strata are corrected for by dividing the allowed error among
them. All statements about all strata then hold together at the stated
confidence.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from recurring_revenue.llm.storage import stored
from recurring_revenue.llm.text_stats import share, with_text_counts

# Rule name to the count and the total that make its share. The base check on
# repeated words comes first, so this rule can only be stricter.
RULES = {
    "symbols": ("n_symbols", "word_chars"),
    "capitals": ("n_upper", "word_chars"),
    "repeated_lines": ("n_dup_lines", "n_lines"),
    "repeated_words": ("n_repeat_words", "n_words"),
}
# Shares are rounded up to one of these percentages. Counts of equal documents
# are thus at most GRID to the power of the rules for each stratum and kind.
GRID = (0, 1, 2, 3, 4, 5, 6, 8, 10, 12, 15, 20, 25, 30, 40, 50, 70, 100)
STEPS = 101
LEAST_WORDS = 10
MOST_REPEATED_PERCENT = 20


@dataclass(frozen=True)
class Risk:
    """At most `false_rejections` of a stratum's good documents may be
    rejected by all rules together, with probability `confidence` at least.
    Strata must be categories: more than `max_strata` is an error."""

    false_rejections: float = 0.02
    confidence: float = 0.95
    max_strata: int = 1000


def binomial_cdf(k: int, n: int, p: float) -> float:
    """Probability of at most k successes in n trials, summed exactly."""
    if k >= n:
        return 1.0
    i = np.arange(1, k + 1)
    logs = np.concatenate([[0.0], np.cumsum(np.log((n - i + 1) / i))])
    logs += np.arange(k + 1) * math.log(p) + (n - np.arange(k + 1)) * math.log1p(-p)
    return float(np.exp(logs).sum())


@dataclass(frozen=True)
class Tally:
    """Documents by whole percentages: each row of `percents` has one for each
    rule, and `times` documents share it."""

    percents: np.ndarray
    times: np.ndarray

    def above(self) -> np.ndarray:
        """For each rule and cutoff below 100, the documents it rejects."""
        counts = np.array([np.bincount(column, self.times, STEPS) for column in self.percents.T])
        return counts[:, :0:-1].cumsum(axis=1)[:, ::-1]

    def where(self, rows: np.ndarray) -> Tally:
        return Tally(self.percents[rows], self.times[rows])


def stricter_steps(bad: Tally, unlabelled: Tally) -> Iterator[tuple[int, int]]:
    """Rules by number and their new cutoffs, one at a time, until every bad
    document that a rule can reject is rejected.

    Next comes the rule and cutoff that add many bad documents, by a wide
    margin, for each unlabelled one. The cutoff is then put halfway to the
    next bad document, as others like those it rejects may lie a little lower.
    """
    heights = np.arange(1, STEPS)
    while len(bad.times):
        added = bad.above()
        rule, cutoff = divmod(int((added * heights / (1 + unlabelled.above())).argmax()), STEPS - 1)
        if not added[rule, cutoff]:
            return
        left = bad.percents[:, rule] <= cutoff
        cutoff = (cutoff + int(bad.percents[left, rule].max(initial=0))) // 2
        yield rule, cutoff
        bad = bad.where(bad.percents[:, rule] <= cutoff)
        unlabelled = unlabelled.where(unlabelled.percents[:, rule] <= cutoff)


def certified_cutoffs(good: Tally, bad: Tally, unlabelled: Tally, limit: float, error: float) -> dict[int, int]:
    """The cutoffs of one stratum by the number of the rule.

    A cutoff rejects what lies above it. Joint cutoffs are certified if so few
    good documents would be rejected by chance in at most `error` of cases
    were the true rate over `limit`. The strictest certified ones are taken.
    """
    total, passing, cutoffs = int(good.times.sum()), good, {}
    for rule, cutoff in stricter_steps(bad, unlabelled):
        passing = passing.where(passing.percents[:, rule] <= cutoff)
        if binomial_cdf(total - int(passing.times.sum()), total, limit) > error:
            break
        cutoffs[rule] = cutoff
    return cutoffs


def select_cutoffs(rows: DataFrame, risk: Risk) -> dict[str, dict[str, int]]:
    """Cutoffs by stratum and rule from rows with stratum, good (missing
    without a label) and a whole percentage for each rule. Only counts of
    equal rows reach the caller."""
    labelled = rows.where("good is not null").select("stratum").distinct()
    strata = [r["stratum"] for r in labelled.limit(risk.max_strata + 1).collect()]
    if len(strata) > risk.max_strata:
        raise ValueError(f"more than {risk.max_strata} strata: name a column of categories")
    if not strata:
        return {}
    kind = F.when(F.col("good"), 0).when(~F.col("good"), 1).otherwise(2).alias("kind")
    counts = rows.where(F.col("stratum").isin(strata)).groupBy("stratum", kind, *RULES).count().toPandas()
    error = (1 - risk.confidence) / len(strata)
    cutoffs: dict[str, dict[str, int]] = {}
    for stratum, of in counts.groupby("stratum"):
        kinds = [of[of["kind"] == k] for k in range(3)]
        tallies = [Tally(k[list(RULES)].to_numpy(), k["count"].to_numpy()) for k in kinds]
        found = certified_cutoffs(*tallies, risk.false_rejections, error)
        cutoffs[stratum] = {list(RULES)[rule]: cutoff for rule, cutoff in found.items()}
    return cutoffs


def on_grid(percent: Column) -> Column:
    """The least percentage of GRID that is not below the given one."""
    return F.filter(F.array(*map(F.lit, GRID)), lambda step: step >= percent)[0]


def judge_quality(
    docs: DataFrame,
    labels: DataFrame,
    risk: Risk = Risk(),
    stratum_col: str = "lang",
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "quality",
) -> DataFrame:
    """Text counts and verdict of every document.

    base_failed: fewer than 10 words, or over 20 percent of the words in
    repeated windows. kept: passes the base check and every rule certified for
    its stratum. `labels` has the id column and 1 for good, 0 for bad; rows
    with another or no label are not used. A document labelled several times
    counts once, and not at all if its labels contradict each other. A missing stratum is one of its
    own. Without enough labels nothing is certified and only the base check
    rejects. Missing and empty texts fail the base check.
    """
    counted = with_text_counts(docs, id_col, text_col, keep=(stratum_col,))
    rows = stored(
        counted.withColumn("stratum", F.coalesce(F.col(stratum_col).cast("string"), F.lit("")))
        .withColumn(
            "base_failed",
            (F.col("n_words") < LEAST_WORDS)
            | (100 * F.col("n_repeat_words") > MOST_REPEATED_PERCENT * F.col("n_words")),
        )
        .withColumns({rule: on_grid(F.floor(100 * F.least(share(*of), F.lit(1.0)))) for rule, of in RULES.items()}),
        "text-counts",
    )
    good = (F.col(label_col) == 1).alias("good")
    marked = labels.where(F.col(label_col).isin(0, 1)).select(F.col(id_col).alias("labelled_id"), good)
    marked = marked.groupBy("labelled_id").agg(F.min("good").alias("good"), F.max("good").alias("also"))
    marked = marked.where("good = also").drop("also")
    judged = rows.where("not base_failed").join(marked, F.col(id_col) == F.col("labelled_id"), "left")
    cutoffs = select_cutoffs(judged, risk)

    passes = F.lit(True)
    for rule in RULES:
        known = {s: c[rule] for s, c in cutoffs.items() if rule in c}
        if known:
            limits = F.create_map(*[F.lit(x) for pair in known.items() for x in pair])
            passes = passes & (F.col(rule) <= F.coalesce(F.try_element_at(limits, F.col("stratum")), F.lit(STEPS)))
    return rows.withColumn("kept", ~F.col("base_failed") & passes).drop("stratum", stratum_col)
