"""Area memberships grow with the market, so no task may load them for all locations."""

import re
from collections import Counter

import pytest

from bonusgrid.operators import placement
from bonusgrid.plans.calculation import diagnostics, scenarios, steps
from bonusgrid.plans.calculation.configuration import RunRequest
from bonusgrid.plans.calculation.engine import Calculation
from bonusgrid.plans.calculation.job import ResultStore
from bonusgrid.plans.calculation.requests import run_requests
from tests.builders import TODAY, write_tables
from tests.comparison import get_executed_plan, collect_row_counts

LOCATIONS = [("01067", "Müden"), ("01067", None), (None, "Müden"), (None, None)]
# The offers are the left side of the join.
OFFERS_AS_BUILD_SIDE = [("ShuffledHashJoin", "BuildLeft")]


@pytest.fixture
def tables(tmp_path) -> str:
    """Write an offer and a duplicated assignment per `LOCATIONS` entry, plus one unmatched row per table."""
    locations = [dict(zip=zip_code, city=city) for zip_code, city in LOCATIONS]
    return write_tables(
        tmp_path,
        market_snapshots=[*locations, dict(zip="20095")],
        area_assignment=[*locations, *locations, dict(zip="80331")],
    )


def get_location_join_strategies(plan: str) -> list[tuple[str, str]]:
    """Return the strategy and build side of each inner join on the location key."""
    return re.findall(
        r"(\w+Join) \[place#\d+\], \[place#\d+\], Inner(?:, (Build\w+))?", plan
    )


def test_scenarios_use_offers_as_build_side(spark, tables):
    scenarios_df = scenarios.bonus_cap_scenarios(spark, tables)
    assert (
        get_location_join_strategies(get_executed_plan(scenarios_df))
        == OFFERS_AS_BUILD_SIDE
    )
    assert collect_row_counts(scenarios_df, "bands", "places") == {
        (len(LOCATIONS), len(LOCATIONS)): 3
    }


def test_membership_join_uses_broadcast_for_skewed_locations(
    spark, tables, monkeypatch
):
    for threshold_name in ("HARMLESS_GROUP_ROWS", "HARMLESS_SHARE_OF_TASK"):
        monkeypatch.setattr(placement, threshold_name, 0)
    scenarios_df = scenarios.bonus_cap_scenarios(spark, tables)
    assert [
        strategy
        for strategy, _ in get_location_join_strategies(get_executed_plan(scenarios_df))
    ] == ["BroadcastHashJoin"]
    assert collect_row_counts(scenarios_df, "bands", "places") == {
        (len(LOCATIONS), len(LOCATIONS)): 3
    }


@pytest.mark.parametrize(
    "query",
    [
        diagnostics.offer_tariff_match,
        steps.offers_with_combined_cap,
        steps.offers_with_commission,
        diagnostics.bonus_target_offers,
        steps.offers_with_own_price,
        steps.offers_with_internal_cost,
        steps.offers_with_margin_cap,
        steps.offers_with_new_customer_cap,
        steps.offers_with_tariff,
        steps.offers_with_total_cap,
    ],
)
def test_matching_uses_offers_as_build_side(spark, tables, query):
    matches = query(spark, tables)
    assert (
        get_location_join_strategies(get_executed_plan(matches)) == OFFERS_AS_BUILD_SIDE
    )
    assert collect_row_counts(matches, "zip", "city") == Counter(LOCATIONS)


def test_band_coverage_uses_offers_as_build_side(spark, tables):
    coverage = diagnostics.rule_band_coverage(spark, tables)
    assert (
        get_location_join_strategies(get_executed_plan(coverage))
        == OFFERS_AS_BUILD_SIDE
    )
    assert collect_row_counts(coverage, "matched_rows", "places") == {
        (len(LOCATIONS), len(LOCATIONS)): 1
    }


def test_requests_use_offers_as_build_side(spark, tables, monkeypatch):
    calculation = Calculation.from_folder(spark, tables)
    store = ResultStore(spark, f"{tables}/store")
    join_strategies = []
    original_draft = store.results.draft

    def draft_spy(df):
        join_strategies.append(get_location_join_strategies(get_executed_plan(df)))
        return original_draft(df)

    monkeypatch.setattr(store.results, "draft", draft_spy)
    requests = [RunRequest(1), RunRequest(1, campaign_id=8)]
    report = run_requests(
        calculation.market, calculation.config, store, TODAY, requests
    )
    assert join_strategies == [OFFERS_AS_BUILD_SIDE] * len(requests)
    assert collect_row_counts(report, "status", "amount") == {
        ("done", len(LOCATIONS)): len(requests)
    }
