"""Row-level access to the metrics: who may see which accounts.

Rules are applied to the facts themselves, before a metric is computed. A
request therefore cannot reach other rows through its filters, its dimensions or
its choice of closing dates.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from recurring_revenue.plans.semantic import MetricFacts, query_metrics

RULE_COLUMNS = ("account_id", "account_name", "segment", "region")


class AccessError(PermissionError):
    """A metric request by a user without access rules."""


@dataclass(frozen=True)
class AccessPolicy:
    """For each user the groups of accounts that they may see.

    A group names account attributes and the value each must have, exactly as
    stored; NULL equals no value. An account in any of the groups is visible.
    The group {} is every account; a user with no groups sees none; one who is
    not listed is refused.
    """

    groups: Mapping[str, Sequence[Mapping[str, str]]]

    def __post_init__(self):
        named = {column for groups in self.groups.values() for group in groups for column in group}
        if named - set(RULE_COLUMNS):
            raise ValueError(f"no account attribute: {', '.join(sorted(named - set(RULE_COLUMNS)))}")

    def visible(self, user: str) -> Column:
        """Whether an account is visible to the user."""
        if user not in self.groups:
            raise AccessError(f"{user!r} has no access rules")
        any_group = F.lit(False)
        for group in self.groups[user]:
            in_group = F.lit(True)
            for column, value in group.items():
                in_group = in_group & F.coalesce(F.col(column) == F.lit(value), F.lit(False))
            any_group = any_group | in_group
        return any_group

    def facts_of(self, user: str, facts: MetricFacts) -> MetricFacts:
        """The part of the facts that belongs to accounts visible to the user.
        Rows of accounts that are missing from the dimension belong to none."""
        accounts = facts.accounts.where(self.visible(user))
        ids = accounts.select("account_id")
        return MetricFacts(
            snapshot=facts.snapshot.join(ids, "account_id", "left_semi"),
            movements=facts.movements.join(ids, "account_id", "left_semi"),
            accounts=accounts,
        )


def query_as(policy: AccessPolicy, user: str, facts: MetricFacts, metrics: Sequence[str], **request) -> DataFrame:
    """Answer a metric request as `query_metrics` does, from the accounts that
    the user may see."""
    return query_metrics(policy.facts_of(user, facts), metrics, **request)
