"""What became of the ARR whose subscription term ran out."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recurring_revenue.config import ReportingWindow
from recurring_revenue.functions.money import money, zero
from recurring_revenue.operators.snapshot import flagged_line_values, refuse_unbillable
from recurring_revenue.sources.publish import materialize

AMOUNTS = ["expiring_arr", "lapsed_arr", "renewed_arr"]


def arr_at_term_bounds(lines: DataFrame, subscriptions: DataFrame, products: DataFrame, arr_currency: str) -> DataFrame:
    """Every subscription with its ARR on its first and on its last day
    (start_arr, end_arr), 0.00 where no eligible line is active then.

    Lines become changes of value per subscription and day before they meet
    the subscription, so an agreement brings at most two rows per calendar
    day to the join, however many lines it has.
    """
    start, end = F.col("line_start_date"), F.col("line_end_date")
    steps = F.array(
        F.struct(start.alias("day"), F.col("value").alias("change")),
        F.struct(F.date_add(end, 1).alias("day"), (-F.col("value")).alias("change")),
    )
    changes = (
        flagged_line_values(lines, products)
        .where(start <= end)
        .select("subscription_id", "never", F.explode(steps).alias("s"))
        .groupBy("subscription_id", F.col("s.day").alias("day"))
        .agg(F.sum("s.change").alias("change"), F.bool_or("never").alias("never"))
    )
    first, last = F.col("start_date"), F.col("end_date")
    counts = (F.col("currency") == arr_currency) & (first <= last)
    change = F.when(counts, refuse_unbillable(F.col("change"), F.col("never")))
    terms = ["subscription_id", "renewed_from_subscription_id", "end_date"]
    return (
        subscriptions.select(*terms, "start_date", "currency")
        .join(changes, "subscription_id", "left")
        .groupBy(*terms)
        .agg(
            money(F.coalesce(F.sum(F.when(F.col("day") <= first, change)), zero())).alias("start_arr"),
            money(F.coalesce(F.sum(F.when(F.col("day") <= last, change)), zero())).alias("end_arr"),
        )
    )


def renewal_outcomes(terms: DataFrame, month_ends: DataFrame, window: ReportingWindow) -> DataFrame:
    """Per reported month end: subscriptions whose term ended that month with
    ARR on their last day, how many were renewed, and the ARR that expired,
    lapsed (nothing renews it) and was renewed (on the renewals' first days).
    renewal_uplift is what renewals added or, if negative, lost.

    terms is arr_at_term_bounds. A subscription counts once under its own id
    and once as a renewal under the id it renews, so one grouping brings both
    together and a widely renewed agreement is summed before the shuffle.
    """
    own = F.struct(
        F.col("subscription_id").alias("id"),
        F.last_day("end_date").alias("month_end"),
        F.col("end_arr").alias("expiring"),
        F.lit(None).cast("decimal(18,2)").alias("renewed"),
    )
    renewed_id = F.col("renewed_from_subscription_id")
    renewal = F.when(
        renewed_id != F.col("subscription_id"),
        F.struct(
            renewed_id.alias("id"),
            F.lit(None).cast("date").alias("month_end"),
            F.lit(None).cast("decimal(18,2)").alias("expiring"),
            F.col("start_arr").alias("renewed"),
        ),
    )
    outcomes = (
        terms.select(F.explode(F.array(own, renewal)).alias("r"))
        .where("r is not null")
        .groupBy("r.id")
        .agg(F.max("r.month_end").alias("snapshot_date"), F.sum("r.expiring").alias("expiring"), F.sum("r.renewed").alias("renewed"))
        .where("expiring > 0")
    )
    sums = outcomes.groupBy("snapshot_date").agg(
        F.count(F.lit(1)).alias("expiring_subscriptions"),
        F.count("renewed").alias("renewed_subscriptions"),
        F.sum("expiring").alias("expiring_arr"),
        F.sum(F.when(F.col("renewed").isNull(), F.col("expiring"))).alias("lapsed_arr"),
        F.sum("renewed").alias("renewed_arr"),
    )
    months = month_ends.where(F.col("snapshot_date") >= F.lit(window.reporting_start))
    counts = ["expiring_subscriptions", "renewed_subscriptions"]
    report = months.join(sums, "snapshot_date", "left").select(
        F.col("snapshot_date").alias("month_end"),
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in counts],
        *[money(F.coalesce(F.col(c), zero())).alias(c) for c in AMOUNTS],
    )
    uplift = money(F.col("renewed_arr") + F.col("lapsed_arr") - F.col("expiring_arr"))
    return report.withColumn("renewal_uplift", uplift).orderBy("month_end")


def renewal_chains(subscriptions: DataFrame) -> DataFrame:
    """Every subscription with the first term of its chain of renewals.

    term_number is the position in the chain, 1 for the first term. chain_status
    is complete, unknown_predecessor if the first term renews a subscription
    that is not there, or cycle if the way back never ends; a cycle has no first
    term and no numbers. original_agrees tells whether original_subscription_id
    names the first term, NULL if either is missing.

    Every subscription looks twice as far back in each round, so a chain of a
    thousand terms takes ten rounds. All terms between a subscription and its
    first one end in earlier rounds than it does; if none ends in a round,
    nothing is left but cycles.
    """
    own = subscriptions.select("subscription_id", "original_subscription_id", F.col("renewed_from_subscription_id").alias("renewed"))
    known = own.select(F.col("subscription_id").alias("before"))
    first = F.col("before").isNull()
    ways = own.join(known, F.col("renewed") == F.col("before"), "left").select(
        "subscription_id",
        F.coalesce("before", "subscription_id").alias("reached"),
        F.when(first, 0).otherwise(1).cast("long").alias("steps"),
        first.alias("ended"),
        (first & F.col("renewed").isNotNull()).alias("broken"),
    )
    ways, left = materialize(ways), None
    while True:
        now = ways.where("not ended").count()
        if now in (0, left):
            break
        left = now
        ahead = ways.select(
            F.col("subscription_id").alias("reached"),
            F.struct(F.col("reached").alias("to"), "steps", "ended", "broken").alias("next"),
        )
        moved = ways.where("not ended").join(ahead, "reached").select(
            "subscription_id", F.col("next.to").alias("reached"), (F.col("steps") + F.col("next.steps")).alias("steps"), "next.ended", "next.broken"
        )
        ways = materialize(ways.where("ended").unionByName(moved))
    status = F.when(~F.col("ended"), "cycle").when(F.col("broken"), "unknown_predecessor").otherwise("complete")
    found = ways.select(
        "subscription_id",
        F.when(F.col("ended"), F.col("reached")).alias("first_subscription_id"),
        F.when(F.col("ended"), F.col("steps") + 1).alias("term_number"),
        status.alias("chain_status"),
    )
    agrees = (F.col("original_subscription_id") == F.col("first_subscription_id")).alias("original_agrees")
    named = subscriptions.select("subscription_id", "original_subscription_id")
    return found.join(named, "subscription_id").select(*found.columns, agrees)
