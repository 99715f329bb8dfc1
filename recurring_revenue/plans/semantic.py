"""The ARR semantic model and the metric query function.

Two metrics live on two facts:

* Ending ARR (snapshot) is semi-additive: summed within a snapshot date, and
  across time the closing date of each period is taken, never a sum.
* Net ARR movement (movements) is fully additive.

Dimensions are reachable only from the facts that link to them; account
attributes come through the many-to-one account link and carry current
values. Requests may use internal names, public names or synonyms, public
requests only the latter two; anything else, including private facts such as
line_arr, is refused.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from recurring_revenue.functions.money import money
from recurring_revenue.sources.publish import MartStore, materialize

SNAPSHOT_FACT = "arr_snapshot"
MOVEMENT_FACT = "arr_movements"


class SemanticError(ValueError):
    """A metric request naming something the model does not expose."""


@dataclass(frozen=True)
class Metric:
    name: str
    public_name: str
    synonyms: tuple[str, ...]
    fact: str
    column: str
    semi_additive: bool


@dataclass(frozen=True)
class Dimension:
    name: str
    public_name: str
    synonyms: tuple[str, ...]
    facts: frozenset[str]
    on_account: bool = False
    is_time: bool = False


# The declared vocabulary: metric and dimension names, public names and
# synonyms, and the facts each dimension can be reached from.
METRICS = (
    Metric(
        "ending_arr",
        "certified_ending_arr",
        ("arr", "annual recurring revenue", "board arr"),
        SNAPSHOT_FACT,
        "ending_arr",
        True,
    ),
    Metric(
        "net_arr_movement",
        "net_arr_movement",
        ("net arr change", "arr movement"),
        MOVEMENT_FACT,
        "movement_amount",
        False,
    ),
)

_BOTH = frozenset({SNAPSHOT_FACT, MOVEMENT_FACT})
DIMENSIONS = (
    Dimension("snapshot_date", "reporting_date", ("month end", "reporting date", "period end"), frozenset({SNAPSHOT_FACT}), is_time=True),
    Dimension("subscription_id", "subscription", ("contract",), frozenset({SNAPSHOT_FACT})),
    Dimension("product_family", "arr_product_family", ("product", "product line"), frozenset({SNAPSHOT_FACT})),
    Dimension("snapshot_date", "movement_date", ("movement month", "change month"), frozenset({MOVEMENT_FACT}), is_time=True),
    Dimension("movement_type", "arr_movement_type", ("arr movement type", "change type"), frozenset({MOVEMENT_FACT})),
    Dimension("account_id", "customer_id", ("customer id", "company id"), _BOTH),
    Dimension("account_name", "customer_name", ("account", "customer", "company"), _BOTH, on_account=True),
    Dimension("segment", "customer_segment", ("customer segment", "market segment"), _BOTH, on_account=True),
    Dimension("region", "customer_region", ("territory", "geography"), _BOTH, on_account=True),
)

GRAINS = ("day", "month", "quarter", "year")


def _norm(name: str) -> str:
    return " ".join(name.strip().lower().split())


def _answers_to(item: Metric | Dimension, key: str, public: bool) -> bool:
    return key in {item.public_name, *item.synonyms} or (not public and key == item.name)


def resolve_metric(name: str, public: bool = False) -> Metric:
    """The metric of that name; with public, internal names are unknown."""
    for m in METRICS:
        if _answers_to(m, _norm(name), public):
            return m
    raise SemanticError(f"unknown or private metric: {name!r}")


def resolve_dimension(name: str, facts: set[str], public: bool = False) -> Dimension:
    """The dimension of that name, if all the facts link to it. A date of
    either fact stands for the shared time axis when both are asked."""
    matches = [d for d in DIMENSIONS if _answers_to(d, _norm(name), public)]
    if not matches:
        raise SemanticError(f"unknown or unapproved dimension: {name!r}")
    for d in matches:
        if facts <= d.facts or (d.is_time and facts == _BOTH):
            return d
    raise SemanticError(f"dimension {name!r} cannot be reached from {', '.join(sorted(facts))}")


@dataclass(frozen=True)
class MetricFacts:
    """The facts and the dimension a metric query runs over."""

    snapshot: DataFrame
    movements: DataFrame
    accounts: DataFrame

    def fact(self, name: str) -> DataFrame:
        return self.snapshot if name == SNAPSHOT_FACT else self.movements

    @classmethod
    def from_build(cls, store: MartStore, build_id: str | None = None) -> MetricFacts:
        """The facts of a published mart build (the newest complete one by
        default), so metric requests read stored facts instead of
        recomputing them from the extracts."""
        build_id = build_id or store.latest()
        return cls(
            snapshot=store.read("fct_arr_snapshot", build_id),
            movements=store.read("fct_arr_movement", build_id),
            accounts=store.read("dim_account", build_id),
        )


def _period(grain: str | None) -> tuple[list[Column], list[str]]:
    d = F.col("snapshot_date")
    if grain is None:
        return [], []
    if grain == "day":
        return [d.alias("period")], ["snapshot_date"]
    if grain == "month":
        return [F.last_day(d).alias("period")], ["snapshot_date"]
    if grain in ("quarter", "year"):
        return [F.trunc(d, grain).alias("period")], ["period_start"]
    raise SemanticError(f"unknown grain {grain!r}; use one of {GRAINS}")


def _matches(column: str, accepted) -> Column:
    """The column holds one of the accepted values, exactly as stored; None
    accepts NULL."""
    values = list(accepted) if isinstance(accepted, (list, tuple, set, frozenset)) else [accepted]
    c = F.col(column)
    hit = F.coalesce(c.isin([v for v in values if v is not None]), F.lit(False))
    return hit | c.isNull() if None in values else hit


def _aggregate_metric(
    facts: MetricFacts,
    metric: Metric,
    dims: list[Dimension],
    grain: str | None,
    start: dt.date | None,
    end: dt.date | None,
    filters: list[tuple[Dimension, object]],
) -> DataFrame:
    """The metric per period and dimensions, with the closing date of each
    period if it is a balance."""
    fact = facts.fact(metric.fact)
    if start is not None:
        fact = fact.where(F.col("snapshot_date") >= F.lit(start))
    if end is not None:
        fact = fact.where(F.col("snapshot_date") <= F.lit(end))
    for d, accepted in filters:
        if d.is_time:
            fact = fact.where(_matches(d.name, accepted))

    used = {d.name: d for d in [*dims, *(d for d, _ in filters)] if not d.is_time}
    fact_dims = [name for name, d in used.items() if not d.on_account]
    account_dims = [name for name, d in used.items() if d.on_account]
    link = ["account_id"] if account_dims and "account_id" not in fact_dims else []
    rolled = fact.groupBy("snapshot_date", *fact_dims, *link).agg(F.sum(metric.column).alias("amount"))
    if account_dims:
        # Facts keep all their rows: an account missing from the dimension
        # falls in the NULL member.
        known = facts.accounts.select("account_id", F.lit(True).alias("_known"), *account_dims)
        rolled = rolled.join(known, "account_id", "left")
    kept = F.lit(True)
    for d, accepted in filters:
        if not d.is_time:
            kept = kept & _matches(d.name, accepted)
        if d.on_account:
            kept = kept & F.col("_known").isNotNull()

    period_cols, _ = _period(grain)
    keys = ["period"] if period_cols else []
    names = [d.name for d in dims]
    if not metric.semi_additive:
        return rolled.where(kept).select("*", *period_cols).groupBy(*keys, *names).agg(money(F.sum("amount")).alias(metric.name))

    # Closing dates are chosen over all rows, filtered out or not. They and
    # the balances come from one stored result: a row per date and slice.
    slices = materialize(
        rolled.withColumn("_kept", kept)
        .groupBy("snapshot_date", *names)
        .agg(money(F.sum(F.when(F.col("_kept"), F.col("amount")))).alias(metric.name), F.bool_or("_kept").alias("_kept"))
    ).select("*", *period_cols)
    # At most one row per calendar day, so the broadcast is bounded by time.
    closing = slices.groupBy(*keys).agg(F.max("snapshot_date").alias("closing_date")).select("closing_date")
    return slices.where("_kept").join(F.broadcast(closing), F.col("snapshot_date") == F.col("closing_date")).drop("snapshot_date", "_kept")


def query_metrics(
    facts: MetricFacts,
    metrics: Sequence[str],
    by: Sequence[str] = (),
    grain: str | None = None,
    start: dt.date | None = None,
    end: dt.date | None = None,
    filters: Mapping[str, object] | None = None,
    labels: str = "internal",
) -> DataFrame:
    """Answer a metric request.

    metrics and by accept internal names, public names or synonyms. grain is
    None (no time axis: Ending ARR at the closing date overall), 'day',
    'month', 'quarter' or 'year'. start and end bound snapshot dates
    inclusively. filters maps dimensions, grouped by or not, to the value or
    values to keep, compared exactly; None keeps NULL, and an account missing
    from the dimension matches no account attribute. Closing dates are chosen
    before the filters apply, so slices add up to the total; only a filter on
    a date comes first, like start and end. labels='public' takes public names
    and synonyms only and names the output columns by their public names.

    Output: the period column (snapshot_date at day or month grain,
    period_start otherwise), the closing snapshot_date when only Ending ARR
    is asked at a coarser grain or with no grain, then the dimensions, then
    one column per metric. Several metrics are each aggregated on their own
    and then matched on the shared keys, NULL matching NULL, so no metric is
    multiplied by another fact's rows.
    """
    public_only = labels == "public"
    resolved = [resolve_metric(m, public_only) for m in metrics]
    if not resolved:
        raise SemanticError("no metric requested")
    fact_names = {m.fact for m in resolved}
    dims = [resolve_dimension(b, fact_names, public_only) for b in by]
    kept = [(resolve_dimension(name, fact_names, public_only), accepted) for name, accepted in (filters or {}).items()]
    date_label = "movement_date" if fact_names == {MOVEMENT_FACT} else "reporting_date"
    if any(d.is_time for d in dims):
        if grain not in (None, "day"):
            raise SemanticError("a date dimension cannot be combined with a coarser grain")
        grain = "day"
        dims = [d for d in dims if not d.is_time]
    dim_names = [d.name for d in dims]
    if len(set(dim_names)) != len(dim_names):
        raise SemanticError("a dimension is requested twice")

    results = [(m, _aggregate_metric(facts, m, dims, grain, start, end, kept)) for m in resolved]
    _, period_names = _period(grain)
    only_balances = all(m.semi_additive for m in resolved)
    show_closing = only_balances and grain not in ("day", "month")

    def shape(m: Metric, out: DataFrame) -> DataFrame:
        cols = []
        if period_names:
            cols.append(F.col("period").alias(period_names[0]))
        if m.semi_additive and show_closing:
            cols.append(F.col("closing_date").alias("snapshot_date"))
        cols += [F.col(d) for d in dim_names] + [F.col(m.name)]
        return out.select(*cols)

    shaped = [(m, shape(m, out)) for m, out in results]
    frame = shaped[0][1]
    keys = [*period_names, *dim_names]
    for _, other in shaped[1:]:
        # fresh names for the right side's keys keep the two sides apart even
        # when both were derived from the same account dimension
        right = other.select(
            *[F.col(k).alias(f"_right_{k}") for k in keys], *[c for c in other.columns if c not in keys]
        )
        if keys:
            cond = [F.col(k).eqNullSafe(F.col(f"_right_{k}")) for k in keys]
            joined = frame.join(right, cond, "full")
            frame = joined.select(
                *[F.coalesce(F.col(k), F.col(f"_right_{k}")).alias(k) for k in keys],
                *[c for c in frame.columns if c not in keys],
                *[c for c in other.columns if c not in keys],
            )
        else:
            # without keys each side is one global total: stack the rows and
            # take each metric from the row that carries it
            stacked = frame.unionByName(other, allowMissingColumns=True)
            frame = stacked.agg(*[F.max(c).alias(c) for c in [*frame.columns, *other.columns]])

    if labels == "public":
        public = {"snapshot_date": date_label}
        public.update({d.name: d.public_name for d in dims})
        public.update({m.name: m.public_name for m in resolved})
        frame = frame.select(*[F.col(c).alias(public.get(c, c)) for c in frame.columns])
    order = [c for c in frame.columns if c in (*period_names, "snapshot_date", date_label)]
    return frame.orderBy(*[F.col(c).asc_nulls_last() for c in order]) if order else frame
