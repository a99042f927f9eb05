"""Check that fallback plans for data too large to broadcast or colocate return the same rows."""

import importlib

import pytest
from pyspark.sql import functions as F

from bonusgrid.analytics import (
    campaigns,
    competition,
    market_quality,
    places,
    result_audits,
)
from bonusgrid.analytics.providers import provider_strength
from bonusgrid.models.place_segments import place_price_segments
from bonusgrid.models.rank_estimate import offer_rank_model
from bonusgrid.operators import placement
from bonusgrid.operators.groups import colocate_with_strategy
from bonusgrid.plans.calculation import job
from bonusgrid.plans.ingest import snapshots
from tests.comparison import assert_matches_sql, collect_row_counts


@pytest.fixture
def count_everything_as_large(settings_of, monkeypatch):
    def force_fallback_plans() -> None:
        for threshold in ("BROADCAST_BYTES", "HARMLESS_SHARE_OF_TASK"):
            monkeypatch.setattr(placement, threshold, 0)
        monkeypatch.setattr(placement, "HARMLESS_GROUP_ROWS", 0.9)
        settings_of(
            {
                "spark.sql.autoBroadcastJoinThreshold": "-1",
                "spark.sql.adaptive.coalescePartitions.enabled": "false",
            }
        )

    return force_fallback_plans


@pytest.mark.parametrize(
    "query",
    [
        job.bonus_calculation,
        snapshots.current_rankings_merge,
        competition.provider_visibility,
        competition.rank_cost_curve,
        market_quality.ranking_integrity,
        market_quality.offer_price_anomalies,
        result_audits.result_band_audit,
        result_audits.bonus_band_compaction,
        result_audits.campaign_conflicts,
        campaigns.campaign_budget_curve,
        campaigns.rank_after_bonus,
        competition.town_top_rivals,
        places.tariff_overlaps,
    ],
)
def test_fallback_plans_match_reference_sql(
    spark, awkward_dir, count_everything_as_large, query
):
    count_everything_as_large()
    statement = getattr(
        importlib.import_module(f"{query.__module__}_sql"), query.__name__.upper()
    )
    assert assert_matches_sql(query(spark, awkward_dir), awkward_dir, statement)


@pytest.mark.parametrize(
    "query", [provider_strength, offer_rank_model, place_price_segments]
)
def test_fallback_plans_return_same_estimates(
    spark, awkward_dir, count_everything_as_large, query
):
    def collect_rounded_rows():
        df = query(spark, awkward_dir)
        double_cols = (name for name, dtype in df.dtypes if dtype == "double")
        return collect_row_counts(
            df.withColumns({name: F.round(name, 8) for name in double_cols})
        )

    baseline = collect_rounded_rows()
    count_everything_as_large()
    assert baseline and collect_rounded_rows() == baseline


@pytest.mark.parametrize(("members", "small"), [(10, True), (50_000, False)])
def test_skewed_group_is_small_only_with_few_distinct_members(spark, members, small):
    df = spark.range(50_000).selectExpr("sign(id) AS key", f"id % {members} AS member")
    assert colocate_with_strategy(df, ["key"], ["member"])[1].small == small
