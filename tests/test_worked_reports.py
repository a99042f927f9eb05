"""Check reports and diagnostics against hand-computed results for nulls, ties and duplicates."""

from collections import Counter
from datetime import date

import pytest

from bonusgrid.analytics import campaigns, competition, market_quality, result_audits
from bonusgrid.plans.calculation import diagnostics
from tests.builders import TODAY, YESTERDAY, write_tables
from tests.comparison import collect_row_counts

TOMORROW = date(2024, 1, 16)
TWO_CALCULATIONS = [{}, dict(feed="Gas")]


def offer(rank: int, provider: str | None, price: int | None, **overrides) -> dict:
    return dict(offer_rank=rank, provider=provider, price_sum_net=price, **overrides)


def band(start: int, end: int, nc: int, ib: int, **overrides) -> dict:
    return dict(
        consumption_from=start, consumption_until=end, nc=nc, ib=ib, **overrides
    )


@pytest.fixture(scope="module")
def history_dir(tmp_path_factory) -> str:
    null_city_location = dict(city=None, households=300)
    return write_tables(
        tmp_path_factory.mktemp("history"),
        bonus_calculation_1=TWO_CALCULATIONS,
        market_snapshots=[
            offer(1, None, 500),
            offer(2, "A", 550, tariff_name="T"),
            offer(2, "B", 90, tariff_name="T"),
            offer(3, "OWN", 561, tariff_name="T", households=120),
            offer(5, "B", None),
            offer(6, "A", 550, basic_rate=100, kwh_sum=500, i_bonus=40),
            offer(1, "OWN", 500, export_date="20240113", **null_city_location),
            offer(
                2,
                "A",
                500,
                export_date="20240230",
                tariff_name="T",
                **null_city_location,
            ),
        ],
        bonus_results=[
            band(1000, 2999, 60, 40),
            band(1000, 2999, 60, 40),
            band(2500, 3999, 60, 40),
            band(5000, 5999, 0, 0),
            band(7000, 6999, 10, 0),
            band(1000, 9999, 20, 0, pid="gone", city=None),
            band(1000, 2999, 50, 40, date_calculated=YESTERDAY),
            band(4000, 4999, 60, 40, date_calculated=YESTERDAY),
            band(2000, 5000, 70, 30, bonuscalculation1_id=2, bonuscampaign_id=8),
            band(1000, 9999, 5, 5, bonuscalculation1_id=3, date_calculated=YESTERDAY),
        ],
    )


REPORTS = {
    competition.own_market_position: (
        "city offers own_rank own_price rival_rank rival_provider rival_price price_gap",
        [("Müden", 5, 3, 561, 1, None, 500, 61), (None, 2, 1, 500, 2, "A", 500, 0)],
    ),
    competition.rank_cost_curve: (
        "offer_rank rankings already_matched households max_needed mean_needed",
        [(1, 1, 0, 100, 65, 65), (2, 2, 1, 400, 15, 3.75), (6, 1, 0, 100, 15, 15)],
    ),
    competition.provider_visibility: (
        "provider rankings first_places top3_places mean_rank top3_share",
        [("A", 2, 0, 2, 2, 1), ("OWN", 2, 1, 2, 2, 1), ("B", 1, 0, 0, 5, 0)],
    ),
    competition.town_top_rivals: ("", [("Müden", 1, "A", 1, 1)]),
    competition.frequent_top_tariffs: (
        "provider total_rows estimated_rows",
        [("A", 4, 2), ("B", 4, 1), ("OWN", 4, 1)],
    ),
    market_quality.snapshot_calendar: (
        "",
        [
            ("Strom_Privat", TODAY, "current", TODAY, 8, 1),
            ("Strom_Privat", TOMORROW, "fallback", TODAY, 8, 1),
            ("Gas", TODAY, "missing", None, 0, 1),
            ("Gas", TOMORROW, "missing", None, 0, 1),
        ],
    ),
    market_quality.snapshot_freshness: (
        "export_date offers places share lag_days mixed_dates",
        [
            (None, 6, 1, 0.75, None, True),
            ("20240113", 1, 1, 0.125, 2, True),
            ("20240230", 1, 1, 0.125, None, True),
        ],
    ),
    market_quality.ranking_integrity: (
        "city offers repeated_rows conflicting_ranks missing_ranks unpriced_ranks price_inversions",
        [("Müden", 6, 1, 1, 1, 1, 1)],
    ),
    market_quality.offer_price_anomalies: (
        "offer_id expected_price median_price sum_mismatch outlier",
        [(3, None, 550, False, True), (6, 560, 550, True, False)],
    ),
    campaigns.rank_after_bonus: (
        "",
        [(1, "P1", "01067", "Müden", 2000, TODAY, 600, 100, 4, 1)],
    ),
    campaigns.bonus_payback: (
        "consumption_from bonus yearly_margin upfront_cost payback_years",
        [(1000, 100, 30, 140, 140 / 30)] * 2
        + [
            (2500, 100, 60, 140, 140 / 60),
            (1000, 90, 30, 130, 130 / 30),
            (2000, 100, 50, 140, 2.8),
        ]
        + [(1000, 20, None, 60, None), (1000, 10, None, None, None)]
        + [
            (*prefix, None, None, None)
            for prefix in [(4000, 100), (5000, 0), (7000, 10)]
        ],
    ),
    campaigns.campaign_bonus_summary: (
        "",
        [
            (7, calculation_id, TODAY, 6, 1, 2, 420, 35, 20, 100)
            for calculation_id in (1, None)
        ]
        + [
            (8, calculation_id, TODAY, 1, 0, 1, 120, 70, 30, 100)
            for calculation_id in (2, None)
        ],
    ),
    campaigns.campaign_budget_curve: (
        "",
        [
            (7, "01067", None, 20, 300, 6_000, 1, 300, 6_000),
            (7, "01067", "Müden", 100, 120, 12_000, 2, 420, 18_000),
            (8, "01067", "Müden", 100, 120, 12_000, 1, 120, 12_000),
        ],
    ),
    result_audits.result_band_audit: (
        "date_calculated bands repeated_bands inverted_bands overlap_kwh gap_kwh",
        [(TODAY, 5, 1, 1, 500, 1000), (YESTERDAY, 2, 0, 0, 0, 1000)],
    ),
    result_audits.bonus_band_compaction: (
        "consumption_from consumption_until nc source_rows",
        [
            (1000, 3999, 60, 3),
            (5000, 5999, 0, 1),
            (1000, 9999, 20, 1),
            (1000, 2999, 50, 1),
        ]
        + [(4000, 4999, 60, 1), (2000, 5000, 70, 1), (1000, 9999, 5, 1)],
    ),
    result_audits.bonus_run_changes: (
        "consumption_from change_kind old_until new_until old_nc new_nc",
        [
            (1000, "changed", 2999, 2999, 50, 60),
            (1000, "added", None, 9999, None, 20),
            (2500, "added", None, 3999, None, 60),
            (4000, "removed", 4999, None, 60, None),
            (5000, "added", None, 5999, None, 0),
            (7000, "added", None, 6999, None, 10),
        ],
    ),
    result_audits.export_reconciliation: (
        "",
        [
            (7, 1, TODAY, TODAY, 6, 0, 1, 0, 5, 5),
            (7, 3, YESTERDAY, TODAY, 1, 1, 0, 0, 0, 0),
            (8, 2, TODAY, TODAY, 1, 0, 0, 0, 1, 1),
        ],
    ),
    result_audits.campaign_conflicts: (
        "",
        [("P1", "01067", "Müden", 1, 2, 3, 2000, 5000, 100)],
    ),
}


@pytest.fixture(scope="module")
def calculation_dir(tmp_path_factory) -> str:
    """Write input tables with no stored results. The tariff costs 100 euros plus 25 cents per kWh."""
    return write_tables(
        tmp_path_factory.mktemp("calculation"),
        bonus_calculation_1=TWO_CALCULATIONS,
        bonus_calculation_2_market=[{}, {}],
        area_assignment=[{}, {}],
        app_users=[
            dict(suffix="audit", email_canonical="a@example.org"),
            dict(suffix=None),
        ],
        market_snapshots=[
            offer(1, "A", 500),
            offer(2, None, 452),
            offer(2, "B", 100),
            offer(3, "OWN", 600),
            offer(4, "C", None),
            offer(1, "A", 300, consumption=1000),
            offer(2, "A", 900, consumption=4000),
            offer(2, "A", 1500, consumption=6000),
        ],
    )


@pytest.mark.parametrize("query", REPORTS)
def test_report_returns_expected_rows(spark, history_dir, query):
    columns, expected = REPORTS[query]
    assert collect_row_counts(query(spark, history_dir), *columns.split()) == Counter(
        expected
    )
