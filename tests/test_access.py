"""Metric requests by users who may see some accounts only."""

from __future__ import annotations

from decimal import Decimal

import pytest
import scenario as sc

from recurring_revenue.operators import movements as mv
from recurring_revenue.operators import snapshot as sn
from recurring_revenue.operators import valuation as va
from recurring_revenue.plans.access import AccessError, AccessPolicy, query_as
from recurring_revenue.plans.semantic import MetricFacts

POLICY = AccessPolicy({"all": [{}], "europe": [{"region": "Europe"}], "small_or_latam": [{"segment": "SMB"}, {"region": "LATAM"}],
                       "small_europe": [{"segment": "SMB", "region": "Europe"}], "none": []})


@pytest.fixture(scope="module")
def facts(spark):
    valued = va.valued_lines(sc.lines(spark), sc.subscriptions(spark), sc.products(spark))
    snapshot = sn.arr_snapshot(sn.active_lines(valued, sc.WINDOW))
    return MetricFacts(snapshot=snapshot, movements=mv.arr_movements(snapshot, sc.accounts(spark), sc.WINDOW), accounts=sc.accounts(spark))


def amounts(df):
    return [r["ending_arr"] for r in df.collect()]


def test_each_user_sees_their_accounts_only(facts):
    latest = {user: amounts(query_as(POLICY, user, facts, ["ending_arr"])) for user in POLICY.groups}
    assert latest == {
        "all": [Decimal("6080.50")],
        "europe": [Decimal("2640.00")],  # 1800 + 840
        "small_or_latam": [Decimal("2340.00")],  # 1500 + 840; the LATAM customer has left
        "small_europe": [Decimal("840.00")],
        "none": [],
    }


def test_filters_and_dimensions_cannot_reach_further(facts):
    asked = query_as(POLICY, "europe", facts, ["ending_arr"], by=["region"], filters={"segment": ["SMB", "Strategic"]})
    assert [(r["region"], r["ending_arr"]) for r in asked.collect()] == [("Europe", Decimal("840.00"))]
    assert query_as(POLICY, "europe", facts, ["ending_arr"], filters={"region": "APAC"}).count() == 0
    moved = query_as(POLICY, "small_europe", facts, ["net_arr_movement"], by=["account_id"])
    assert [r["account_id"] for r in moved.collect()] == ["A3"]


def test_users_without_rules_and_unknown_attributes_are_refused(facts):
    with pytest.raises(AccessError):
        query_as(POLICY, "stranger", facts, ["ending_arr"])
    with pytest.raises(ValueError):
        AccessPolicy({"x": [{"ending_arr": "1"}]})
