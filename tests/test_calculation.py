from collections import Counter, defaultdict
from dataclasses import replace
from datetime import date

import pytest
from pyspark.sql.functions import col, raise_error, when

from bonusgrid.operators.pricing import MarginPolicy
from bonusgrid.plans.calculation.configuration import RunRequest
from bonusgrid.plans.calculation.engine import Calculation
from bonusgrid.plans.calculation.incremental import (
    BONUS,
    CurrentBonuses,
    changed_places,
    place_digests,
)
from bonusgrid.plans.calculation.job import ResultStore, run_backfill, run_calculations
from bonusgrid.plans.calculation.scenarios import RuleChange, rule_tuning, tune_rules
from bonusgrid.plans.calculation.requests import run_requests
from bonusgrid.schemas import CALCULATION_ID
from bonusgrid.sources.files import Journal
from tests.builders import TODAY, YESTERDAY, make_df, write_tables
from tests.comparison import get_executed_plan, collect_row_counts

BAND_COLUMNS = ("consumption_from", "consumption_until", "nc", "ib")

# With the default configuration, the tariff costs 350, 600, 850, 1100 and 1600 at these levels.
EXAMPLE_MARKET = [
    dict(
        consumption=consumption, offer_rank=rank, provider=provider, price_sum_net=price
    )
    for consumption, rank, provider, price in [
        (1000, 1, "A", 300),  # ranks higher than the rule allows
        (
            1000,
            2,
            "B",
            340,
        ),  # needs a bonus of 10; matches the rule despite being below its band
        (1000, 2, "C", 999),  # duplicate rank
        (2000, 1, "A", 440),  # unreachable
        (2000, 2, "B", 478),  # best reachable rank; needs a bonus of 125
        (2000, 3, "C", 503),  # needs a bonus of 100, above the margin cap of 60
        (2000, 4, "OWN", 530),
        (2000, 5, "D", 561),  # needs a bonus of 40, within the margin cap
        (3000, 2, "A", 600),  # unreachable, so the previous band covers this level
        (4000, 2, None, 1150),  # needs no bonus
        (6000, 2, "A", 1590),  # above the last rule's consumption band
    ]
]


@pytest.fixture
def calculation_of(spark, tmp_path):
    def build(**tables) -> Calculation:
        return Calculation.from_folder(
            spark, write_tables(tmp_path / "tables", **tables)
        )

    return build


@pytest.fixture
def store(spark, tmp_path):
    return ResultStore(spark, str(tmp_path / "store"))


@pytest.mark.parametrize(
    ("policy", "parts"),
    [
        (MarginPolicy.SPEND_MARGIN, (60, 40)),
        (MarginPolicy.WITHIN_MARGIN, (20, 20)),
    ],
)
def test_bands_match_hand_calculated_example(calculation_of, policy, parts):
    bands = replace(
        calculation_of(market_snapshots=EXAMPLE_MARKET), policy=policy
    ).bands()
    expected = [(1000, 1999, 0, 10), (2000, 3999, *parts), (4000, 9999, 0, 0)]
    assert collect_row_counts(bands, *BAND_COLUMNS) == Counter(expected)


EDGE_CASES = {
    "a price that floats would overshoot costs no further step": (
        dict(
            market_snapshots=[dict(consumption=2500, price_sum_net=750)],
            tariffs_available=[dict(kwhrate="0.28")],
        ),
        [(2500, 9999, 30, 20)],
    ),
    "without a minimum the whole bonus is instant": (
        dict(bonus_calculation_2_market=[dict(min_bonus_ib_abs=None)]),
        [(2000, 9999, 0, 50)],
    ),
    "a missing town matches a missing town": (
        dict(market_snapshots=[dict(city=None)], area_assignment=[dict(city=None)] * 2),
        [(2000, 9999, 30, 20)],
    ),
    "an untyped rule is no wildcard beside typed ones": (
        dict(bonus_calculation_2_market=[{}, dict(area_type="away")]),
        [],
    ),
    "a repeat does not inherit the retailer's rank": (
        dict(market_snapshots=[dict(provider="OWN"), {}]),
        [],
    ),
    "tied candidates both stay": (
        dict(tariffs_available=[{}, dict(basicrate=99)]),
        [(2000, 1999, 30, 20), (2000, 9999, 30, 20)],
    ),
}


@pytest.mark.parametrize(("tables", "expected"), EDGE_CASES.values(), ids=EDGE_CASES)
def test_edge_cases(calculation_of, tables, expected):
    assert collect_row_counts(
        calculation_of(**tables).bands(), *BAND_COLUMNS
    ) == Counter(expected)


def test_bonus_is_smallest_step_multiple_covering_price_gap(spark, awkward_dir):
    calculation = Calculation.from_folder(spark, awkward_dir)
    targets = calculation.targets(calculation.match(calculation.terms)).collect()
    assert targets
    for row in targets:
        gap = max(row.own_price - row.price_sum_net, 0)
        assert gap <= row.nc + row.ib == row.needed < gap + row.abssteps
        assert row.nc % row.abssteps == row.ib % row.abssteps == 0
        assert row.nc_cap is None or row.nc <= row.nc_cap


def test_market_is_pruned_and_shuffled_once(spark, sample_dir, settings_of):
    settings_of(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.maxMetadataStringLength": "999",
        }
    )
    plan = get_executed_plan(Calculation.from_folder(spark, sample_dir).bands())
    shuffles = [
        line for line in plan.splitlines() if "Exchange hashpartitioning" in line
    ]
    (scan,) = (line for line in plan.splitlines() if "market_snapshots" in line)
    # The area assignments account for the other two shuffles.
    assert len(shuffles) == 3 and all(
        "hashpartitioning(place" in line for line in shuffles
    )
    assert "EqualTo(snapshot_date,2024-01-15)" in scan and "tariff_name" not in scan
    assert not any(
        keyword in plan
        for keyword in ("Python", "Cartesian", "NestedLoop", "SinglePartition")
    )


def test_only_successful_runs_overwrite_results_for_their_date(
    spark, calculation_of, store
):
    calculation = calculation_of(
        market_snapshots=[
            dict(snapshot_date=YESTERDAY),
            dict(feed="Strom_Heiz", snapshot_date=date(2024, 1, 13)),
        ],
        bonus_calculation_1=[
            {},
            dict(product_ext_name="unknown"),
            dict(feed="Strom_Heiz"),
            dict(costmodelinternal_name=None),
            {},
        ],
    )
    history = [{CALCULATION_ID: calc_id} for calc_id in range(1, 6)] + [
        dict(date_calculated=YESTERDAY)
    ]
    store.results.replace(make_df(spark, "bonus_results", *history))
    for _ in range(2):
        outcomes = run_calculations(
            calculation.market,
            calculation.config,
            store,
            TODAY,
            calculation_ids=[1, 2, 3, 4],
        )
    failures = {run.calculation_id: run.failure for run in outcomes}
    assert failures == {1: None, 2: None, 3: "no_snapshot", 4: "no_internal_cost"}
    assert collect_row_counts(
        store.results.read(), CALCULATION_ID, "date_calculated", "nc"
    ) == Counter(
        [
            (1, TODAY, 30),
            (1, YESTERDAY, 60),
            (3, TODAY, 60),
            (4, TODAY, 60),
            (5, TODAY, 60),
        ]
    )
    assert collect_row_counts(
        store.ledger(), "department_responsible", "billing_name", "amount"
    ) == Counter(
        {("sales", "bonuscalculation 1", 1): 2, ("sales", "bonuscalculation 2", 0): 2}
    )


def test_interrupted_run_commits_no_results_or_billing(
    spark, calculation_of, store, stopped_at
):
    calculation = calculation_of()
    store.results.replace(make_df(spark, "bonus_results", {}))
    with stopped_at(Journal, "append"):
        run_calculations(calculation.market, calculation.config, store, TODAY)
    assert collect_row_counts(store.results.read(), "nc") == Counter([(60,)])
    assert store.ledger().isEmpty()


def test_backfill_resumes_unfinished_runs(calculation_of, store, stopped_at):
    days = [date(2024, 1, day) for day in (10, 11, 12, 13)]
    calculation = calculation_of(
        market_snapshots=[dict(snapshot_date=day) for day in days[::3]]
    )
    backfill_args = (calculation.market, calculation.config, store, days[0], days[-1])
    with stopped_at(ResultStore, "save", call=3):
        run_backfill(*backfill_args)
    files = set(store.results.read().inputFiles())
    resumed = run_backfill(*backfill_args)
    assert {run.day.day: run.failure for run in resumed} == {
        12: "no_snapshot",
        13: None,
    }
    assert files < set(store.results.read().inputFiles())
    assert sorted(
        row.date_calculated.day for row in store.results.read().collect()
    ) == [10, 11, 13]


def test_backfill_failure_preserves_completed_days(calculation_of, store, monkeypatch):
    days = [date(2024, 1, day) for day in range(8, 16)]
    calculation = calculation_of(
        market_snapshots=[dict(snapshot_date=day) for day in days]
    )
    bands = Calculation.bands
    should_succeed = col("date_calculated") != days[4]
    nc_or_error = when(should_succeed, col("nc")).otherwise(
        raise_error("stopped by the test")
    )
    monkeypatch.setattr(
        Calculation, "bands", lambda *args: bands(*args).withColumn("nc", nc_or_error)
    )
    with pytest.raises(Exception, match="stopped by the test"):
        run_backfill(calculation.market, calculation.config, store, days[0], days[-1])
    assert collect_row_counts(store.results.read(), "date_calculated") == Counter(
        (day,) for day in days[:4]
    )
    assert {day for day, _ in store.finished_runs()} == set(days[:4])


def test_change_detection_returns_only_places_with_changed_offers_or_terms(
    spark, calculation_of
):
    cities = ("same", "repriced", "vanished", "closed")
    calculation = calculation_of(
        market_snapshots=[dict(city=city, snapshot_date=YESTERDAY) for city in cities]
        + [
            dict(city="same"),
            dict(city="repriced", price_sum_net=560),
            dict(city="closed"),
        ],
        area_assignment=[dict(city=city) for city in cities[:3]]
        + [dict(city="closed", area_collection="south")],
        area_definition=[
            {},
            dict(area_collection="south", available_bonus_until=YESTERDAY),
        ],
        tariffs_available=[{}, dict(area_collection="south")],
    )
    stored = make_df(spark, "bonus_results", dict(city="same"))
    snapshots = (
        calculation.market.filter(col("snapshot_date") == day)
        for day in (YESTERDAY, TODAY)
    )
    digests = [place_digests(offers, "OWN") for offers in snapshots]
    changed = changed_places(calculation, YESTERDAY, digests, stored)
    assert collect_row_counts(changed, "city") == Counter(
        (city,) for city in cities[1:]
    )


def test_digest_uses_first_loaded_competitor_per_rank(spark):
    prices = {"plain": [550], "repeated": [550, 560, 550], "swapped": [560, 550, 550]}
    offers = [
        dict(city=city, price_sum_net=price)
        for city in prices
        for price in prices[city]
    ]
    own_offer = dict(city="plain", provider="OWN", offer_rank=1)
    digests = place_digests(
        make_df(spark, "market_snapshots", *offers, own_offer), "OWN"
    )
    digest_by_city = dict(digests.select("place.city", "digest").collect())
    assert (
        digest_by_city["plain"]
        == digest_by_city["repeated"]
        != digest_by_city["swapped"]
    )


def test_later_requests_supersede_earlier_ones_unless_they_fail(calculation_of, store):
    calculation = calculation_of()
    requests = [
        RunRequest(1),
        RunRequest(1, 8, department="web"),
        RunRequest(1, 9, "Gas_Privat"),
    ]
    report = run_requests(
        calculation.market, calculation.config, store, TODAY, requests
    )
    assert collect_row_counts(report) == Counter(
        [
            (1, 1, 7, "sales", "Strom_Privat", "done", 1, 50, 0),
            (1, 2, 8, "web", "Strom_Privat", "done", 1, 50, 1),
            (1, 3, 9, "sales", "Gas_Privat", "no_snapshot", None, None, 0),
        ]
    )
    assert collect_row_counts(store.ledger(), "department_responsible") == Counter(
        [("sales",), ("web",)]
    )


def test_incremental_update_matches_full_run(spark, awkward_dir, tmp_path):
    full = Calculation.from_folder(spark, awkward_dir)
    bonuses = CurrentBonuses(spark, str(tmp_path))
    bonuses.start(full.market, full.config, date(2024, 1, 13))
    is_failed = ~col(CALCULATION_ID).isin([calc_id for _, calc_id in full.ready_runs()])
    retained_rows = collect_row_counts(bonuses.read().filter(is_failed))
    changes = collect_row_counts(bonuses.update(full.market, full.config, TODAY))
    assert (
        collect_row_counts(bonuses.update(full.market, full.config, TODAY)) == changes
    )
    assert (
        collect_row_counts(bonuses.read())
        == collect_row_counts(full.bands(), *BONUS) + retained_rows
    )


def test_bonuses_retained_after_failed_run_are_deleted_once_area_expires(
    spark, calculation_of, tmp_path
):
    start_date = date(2024, 1, 10)
    calculation = calculation_of(
        market_snapshots=[dict(snapshot_date=start_date), {}],
        area_definition=[dict(available_bonus_until=start_date)],
    )
    inputs = (calculation.market, calculation.config)
    bonuses = CurrentBonuses(spark, f"{tmp_path}/bonuses")
    bonuses.start(*inputs, start_date)
    assert bonuses.update(*inputs, YESTERDAY).isEmpty()
    assert collect_row_counts(
        bonuses.update(*inputs, TODAY), "copies_delta"
    ) == Counter([(-1,)])
    assert bonuses.read().isEmpty()


def reference_scores(calculation: Calculation) -> dict[int, tuple]:
    offers = calculation.competitors("households")
    rankings = defaultdict(list)
    for row in calculation.targets(
        calculation.match(calculation.terms, offers)
    ).collect():
        rankings[row[CALCULATION_ID], row.place, row.consumption].append(row)
    reach, spend = Counter(), Counter()
    for (calc_id, *_), rows in rankings.items():
        households = max(row.households for row in rows)
        reach[calc_id] += households * any(row.offer_rank <= 3 for row in rows)
        spend[calc_id] += households * max(row.needed for row in rows)
    return {calc_id: (reach[calc_id], spend[calc_id]) for calc_id in reach}


def test_tuning_matches_best_of_separate_scenario_runs(spark, small_dir):
    calculation = Calculation.from_folder(spark, small_dir)
    scenarios = {
        RuleChange(): {},
        RuleChange(step_percent=20): {
            "abssteps": (col("abssteps") / 5).cast("decimal(12,2)")
        },
        RuleChange(lowest_rank_shift=-2): {"lowest_rank": col("lowest_rank") - 2},
    }
    config = calculation.config
    scores = {
        change: reference_scores(
            replace(
                calculation,
                config=replace(config, rules=config.rules.withColumns(overrides)),
            )
        )
        for change, overrides in scenarios.items()
    }
    recommendations = tune_rules(calculation, list(scenarios)).collect()
    assert {row[CALCULATION_ID] for row in recommendations} == set(scores[RuleChange()])
    for row in recommendations:
        options = [score[row[CALCULATION_ID]] for score in scores.values()]
        within_budget = [option for option in options if option[1] <= options[0][1]]
        assert (row.current_top_households, row.current_spend) == options[0]
        assert (row.top_households, row.spend) == max(
            within_budget, key=lambda o: (o[0], -o[1])
        )


def test_default_tuning_improves_reach_without_increasing_spend(spark, sample_dir):
    recommendations = rule_tuning(spark, sample_dir).collect()
    assert all(row.spend <= row.current_spend for row in recommendations)
    assert all(
        row.top_households >= row.current_top_households for row in recommendations
    )
    assert any(
        row.top_households > row.current_top_households for row in recommendations
    )
