"""Task and file counts scale with row count, so task and file sizes stay bounded."""

from collections import Counter

import pyarrow.parquet as pq
import pytest

from bonusgrid.analytics import price_history
from bonusgrid.operators import placement
from bonusgrid.plans.calculation import diagnostics, scenarios, steps
from bonusgrid.plans.calculation.configuration import RunRequest
from bonusgrid.plans.calculation.engine import Calculation
from bonusgrid.plans.calculation.job import ResultStore
from bonusgrid.plans.calculation.requests import run_requests
from bonusgrid.plans.ingest.snapshots import compact_history, snapshot_table
from tests.builders import TODAY, YESTERDAY, make_df, write_tables
from tests.comparison import get_executed_plan, collect_row_counts

ZIPS = [f"0{1000 + number}" for number in range(12)]
RUNS = (1, 2, 3)
TASK_CAPACITY = 6
EXPECTED_MATCH_TASKS = len(ZIPS) * len(RUNS) // TASK_CAPACITY
TARIFFS = {"P1": "north", "P2": "north", "P3": "south"}
EXPECTED_TARIFF_TASKS = len(ZIPS) * len(TARIFFS) // TASK_CAPACITY


@pytest.fixture
def shared_market(tmp_path) -> str:
    """Write tables where three calculations share the same offers, one per location."""
    return write_tables(
        tmp_path,
        market_snapshots=[dict(zip=code) for code in ZIPS],
        area_assignment=[dict(zip=code) for code in ZIPS],
        bonus_calculation_1=[dict(bonuscalculation1_id=run) for run in RUNS],
        bonus_calculation_2_market=[dict(bonuscalculation1_id=run) for run in RUNS],
    )


@pytest.fixture
def task_counts(spark, monkeypatch) -> list[int]:
    """Set the per-task row limit to `TASK_CAPACITY` and record each requested partition count."""
    dataframe_cls = type(spark.range(0))
    partition_counts = []
    original_repartition = dataframe_cls.repartition

    def repartition_spy(df, num_partitions, *keys):
        partition_counts.append(num_partitions)
        return original_repartition(df, num_partitions, *keys)

    monkeypatch.setattr(placement, "MOST_HELD_ROWS_PER_TASK", TASK_CAPACITY)
    monkeypatch.setattr(dataframe_cls, "repartition", repartition_spy)
    return partition_counts


@pytest.mark.parametrize(
    "query",
    [
        diagnostics.bonus_caps,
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
def test_task_count_scales_with_matches_across_runs(
    spark, shared_market, task_counts, query
):
    matches = collect_row_counts(
        query(spark, shared_market), "bonuscalculation1_id", "zip"
    )
    assert matches == Counter((run, code) for run in RUNS for code in ZIPS)
    assert task_counts == [EXPECTED_MATCH_TASKS]


def test_rule_changes_exceeding_broadcast_limit_are_scored_in_batches(
    spark, shared_market, task_counts, monkeypatch
):
    calculation = Calculation.from_folder(spark, shared_market)
    changes = [
        scenarios.RuleChange(cap_percent=percent) for percent in (85, 100, 125, 85)
    ]
    monkeypatch.setattr(
        placement, "BROADCAST_BYTES", 4 * placement._size_in_bytes(calculation.terms)
    )
    scores_df = scenarios.score_changes(calculation, changes).select(
        "*", "change.cap_percent"
    )
    metrics = collect_row_counts(
        scores_df, "bonuscalculation1_id", "cap_percent", "top_households", "spend"
    )
    assert metrics == Counter(
        (run, cap, 1200, 60_000) for run in RUNS for cap in (85, 100, 125)
    )
    assert task_counts == [2 * EXPECTED_MATCH_TASKS, EXPECTED_MATCH_TASKS]


def test_task_count_scales_with_scenarios(spark, shared_market, task_counts):
    bands = collect_row_counts(
        scenarios.bonus_cap_scenarios(spark, shared_market), "cap_percent", "bands"
    )
    assert bands == {(percent, len(ZIPS)): len(RUNS) for percent in (50, 100, 150)}
    assert task_counts == [3 * EXPECTED_MATCH_TASKS]


def test_funnel_task_count_scales_with_staged_offer_matches(
    spark, shared_market, task_counts
):
    funnel_df = diagnostics.calculation_funnel(spark, shared_market)
    assert collect_row_counts(funnel_df, "matched_rows", "result_rows") == {
        (len(ZIPS), len(ZIPS)): len(RUNS)
    }
    assert task_counts == [EXPECTED_MATCH_TASKS] * 2


def test_band_coverage_task_count_scales_with_matches(
    spark, shared_market, task_counts
):
    coverage_df = diagnostics.rule_band_coverage(spark, shared_market)
    assert collect_row_counts(coverage_df, "matched_rows", "places") == {
        (len(ZIPS), len(ZIPS)): len(RUNS)
    }
    assert task_counts == [EXPECTED_MATCH_TASKS]


def test_request_task_count_scales_with_requested_runs(
    spark, shared_market, task_counts
):
    calculation = Calculation.from_folder(spark, shared_market)
    store = ResultStore(spark, f"{shared_market}/store")
    requests = [RunRequest(1), RunRequest(3)]
    report_df = run_requests(
        calculation.market, calculation.config, store, TODAY, requests
    )
    assert collect_row_counts(report_df, "status", "amount") == {("done", len(ZIPS)): 2}
    assert task_counts == [2 * len(ZIPS) // TASK_CAPACITY]


def test_compaction_shuffles_once_and_splits_snapshots_across_files(
    spark, tmp_path, monkeypatch
):
    offers = [
        dict(snapshot_date=day, zip=code) for day in (TODAY, YESTERDAY) for code in ZIPS
    ]
    snapshots = snapshot_table(spark, str(tmp_path))
    plans = []
    original_write = snapshots._write_version

    def write_version_spy(df):
        plans.append(get_executed_plan(df))
        return original_write(df)

    monkeypatch.setattr(snapshots, "_write_version", write_version_spy)
    monkeypatch.setattr(placement, "MOST_HELD_ROWS_PER_TASK", TASK_CAPACITY)
    compact_history(make_df(spark, "market_snapshots", *offers, *offers), snapshots)
    assert collect_row_counts(snapshots.read(), "offer_id") == Counter(
        (n + 1,) for n in range(len(offers))
    )
    assert [plan.count(" Exchange ") for plan in plans] == [1]
    assert max(
        pq.read_metadata(file).num_rows for file in tmp_path.rglob("*.parquet")
    ) < len(ZIPS)


@pytest.fixture
def repriced_market(spark):
    """Build two daily snapshots with one offer per location, doubling its price on day two."""
    days = [dict(snapshot_date=YESTERDAY, price_sum_net=300), dict(price_sum_net=600)]
    return make_df(
        spark,
        "market_snapshots",
        *(dict(day, zip=code) for day in days for code in ZIPS),
    )


def test_change_detection_task_count_scales_with_rows(repriced_market, task_counts):
    changes = collect_row_counts(
        price_history.find_changed_offers(repriced_market), "zip", "change_kind"
    )
    assert changes == Counter((code, "repriced") for code in ZIPS)
    assert task_counts == [2 * len(ZIPS) // TASK_CAPACITY]


def test_chained_index_task_count_scales_with_rows(repriced_market, task_counts):
    index = collect_row_counts(
        price_history.compute_chained_index(repriced_market),
        "matched_offers",
        "price_index",
    )
    assert index == Counter([(0, 100), (len(ZIPS), 200)])
    assert task_counts == [2 * len(ZIPS) // TASK_CAPACITY]


@pytest.fixture
def crowded_market(tmp_path, monkeypatch) -> str:
    """Like `shared_market`, but skewed: one null-location offer has many higher-priced duplicates."""
    monkeypatch.setattr(placement, "HARMLESS_GROUP_ROWS", TASK_CAPACITY)
    locations = [dict(zip=None, city=None), *(dict(zip=code) for code in ZIPS[1:])]
    return write_tables(
        tmp_path,
        market_snapshots=[*locations, *[dict(locations[0], price_sum_net=560)] * 30],
        area_assignment=locations,
        bonus_calculation_1=[dict(bonuscalculation1_id=run) for run in RUNS],
        bonus_calculation_2_market=[dict(bonuscalculation1_id=run) for run in RUNS],
    )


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
def test_task_count_is_unaffected_by_skewed_duplicates(
    spark, crowded_market, task_counts, query
):
    matches = collect_row_counts(
        query(spark, crowded_market), "bonuscalculation1_id", "zip", "price_sum_net"
    )
    assert matches == Counter(
        (run, code, 550) for run in RUNS for code in [None, *ZIPS[1:]]
    )
    assert task_counts == [EXPECTED_MATCH_TASKS]


def test_filtered_market_task_count_is_unaffected_by_skewed_duplicates(
    spark, crowded_market, task_counts
):
    calculation = Calculation.from_folder(spark, crowded_market)
    filtered_df = calculation.snapshot_rows.filter(f"zip IS NULL OR zip < '{ZIPS[6]}'")
    offers_df = calculation.competitors(rows=filtered_df).select(
        "place.zip", "price_sum_net"
    )
    assert collect_row_counts(offers_df, "zip", "price_sum_net") == Counter(
        (code, 550) for code in [None, *ZIPS[1:6]]
    )
    assert task_counts == [6 * len(RUNS) // TASK_CAPACITY]


def test_skewed_location_with_many_ranks_is_split_across_partitions(
    spark, tmp_path, task_counts, monkeypatch
):
    monkeypatch.setattr(placement, "HARMLESS_GROUP_ROWS", TASK_CAPACITY)
    ranks = range(1, 10 * TASK_CAPACITY + 1)
    data_dir = write_tables(
        tmp_path, market_snapshots=[dict(offer_rank=rank) for rank in ranks] * 2
    )
    matches_df = diagnostics.offer_tariff_match(spark, data_dir)
    rows = matches_df.selectExpr("offer_rank", "spark_partition_id() AS task").collect()
    assert sorted(row.offer_rank for row in rows) == list(ranks)
    assert max(Counter(row.task for row in rows).values()) <= 2 * TASK_CAPACITY
    assert task_counts == [len(ranks) // TASK_CAPACITY]


def test_band_coverage_task_count_is_unaffected_by_skewed_duplicates(
    spark, crowded_market, task_counts
):
    coverage_df = diagnostics.rule_band_coverage(spark, crowded_market)
    assert collect_row_counts(coverage_df, "matched_rows", "places") == {
        (len(ZIPS), len(ZIPS)): len(RUNS)
    }
    assert task_counts == [EXPECTED_MATCH_TASKS]


def test_request_task_count_is_unaffected_by_skewed_duplicates(
    spark, crowded_market, task_counts
):
    calculation = Calculation.from_folder(spark, crowded_market)
    store = ResultStore(spark, f"{crowded_market}/store")
    requests = [RunRequest(1), RunRequest(3)]
    report_df = run_requests(
        calculation.market, calculation.config, store, TODAY, requests
    )
    metrics = collect_row_counts(report_df, "status", "amount", "bonus_total")
    assert metrics == {("done", len(ZIPS), 50 * len(ZIPS)): 2}
    assert task_counts == [2 * len(ZIPS) // TASK_CAPACITY]


@pytest.fixture
def overlapping_tariffs(tmp_path) -> str:
    """Write tables where one calculation has three tariffs per location, from two sales areas."""
    areas = [dict(area_collection=name) for name in ("north", "south")]
    tariffs = [dict(pid=pid, area_collection=name) for pid, name in TARIFFS.items()]
    return write_tables(
        tmp_path,
        market_snapshots=[dict(zip=code) for code in ZIPS],
        area_assignment=[dict(area, zip=code) for area in areas for code in ZIPS] * 2,
        area_definition=areas,
        tariffs_available=tariffs * 2,
    )


def test_band_coverage_task_count_scales_with_tariffs(
    spark, overlapping_tariffs, task_counts
):
    coverage_df = diagnostics.rule_band_coverage(spark, overlapping_tariffs)
    assert collect_row_counts(coverage_df, "matched_rows", "places") == {
        (len(ZIPS) * len(TARIFFS), len(ZIPS)): 1
    }
    assert task_counts == [EXPECTED_TARIFF_TASKS]


@pytest.mark.parametrize(
    ("rows", "largest", "pairs"), [(0, 0, 0), (3, 3, 300), (10, 3, 314), (50, 3, 354)]
)
def test_max_join_pairs_applies_high_fanout_only_to_its_own_group(rows, largest, pairs):
    assert placement.max_join_pairs({2: 9, 100: 1}, rows, largest) == pairs


def test_task_count_ignores_tariffs_for_other_consumption_ranges(
    spark, tmp_path, task_counts
):
    levels = (2000, 3000, 4000)
    data_dir = write_tables(
        tmp_path,
        market_snapshots=[
            dict(zip=code, consumption=level) for code in ZIPS for level in levels
        ],
        area_assignment=[dict(zip=code) for code in ZIPS],
        tariffs_available=[
            dict(consumption_from=level, consumption_until=level) for level in levels
        ],
    )
    matches = collect_row_counts(
        diagnostics.offer_tariff_match(spark, data_dir), "zip", "tariff_until"
    )
    assert matches == Counter((code, level) for code in ZIPS for level in levels)
    assert task_counts == [len(ZIPS) * len(levels) // TASK_CAPACITY]


def test_request_task_count_scales_with_tariffs(
    spark, overlapping_tariffs, task_counts
):
    calculation = Calculation.from_folder(spark, overlapping_tariffs)
    store = ResultStore(spark, f"{overlapping_tariffs}/store")
    requests = [RunRequest(1), RunRequest(1, campaign_id=8)]
    report_df = run_requests(
        calculation.market, calculation.config, store, TODAY, requests
    )
    num_bands = len(ZIPS) * len(TARIFFS)
    assert collect_row_counts(report_df, "status", "amount", "bonus_total") == {
        ("done", num_bands, 50 * num_bands): 2
    }
    assert task_counts == [EXPECTED_TARIFF_TASKS] * len(requests)


@pytest.mark.parametrize(
    "query",
    [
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
def test_task_count_scales_with_tariffs(spark, overlapping_tariffs, task_counts, query):
    matches = collect_row_counts(query(spark, overlapping_tariffs), "pid", "zip")
    assert matches == Counter((pid, code) for pid in TARIFFS for code in ZIPS)
    assert task_counts == [EXPECTED_TARIFF_TASKS]
