"""Check reports that no single SQL query reproduces against exact results computed in Python."""

import itertools
import math
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import date

import pytest

from bonusgrid.analytics.places import market_place_sample, sample_places
from bonusgrid.analytics.price_levels import approx_price_quantiles
from bonusgrid.analytics.providers import (
    approx_provider_reach,
    merge_reach_sketches,
    build_daily_reach_sketches,
    provider_repricing_groups,
    provider_strength,
)
from bonusgrid.analytics.providers_sql import PROVIDER_REPRICING_GROUPS
from tests.builders import make_df, stored_rows, write_tables
from tests.comparison import assert_matches_sql, collect_row_counts, to_row_counts


def group_rows(rows: list[dict], *keys: str) -> dict[tuple, list[dict]]:
    groups = defaultdict(list)
    for row in rows:
        groups[tuple(row[key] for key in keys)].append(row)
    return groups


def test_provider_strength_matches_reference_power_iteration(spark, data_dir):
    market = sorted(
        stored_rows(data_dir, "market_snapshots"), key=lambda row: -row["offer_id"]
    )
    votes, providers = Counter(), set()
    for offers in group_rows(
        market, "feed", "snapshot_date", "zip", "city", "consumption"
    ).values():
        by_rank = {offer["offer_rank"]: offer["provider"] for offer in offers}
        ranking = [
            by_rank[rank] for rank in sorted(by_rank) if by_rank[rank] is not None
        ]
        providers.update(ranking)
        votes.update(
            (below, above)
            for above, below in itertools.pairwise(ranking)
            if above != below
        )
    out_degree = Counter(src for src, _ in votes.elements())
    in_degree = Counter(dst for _, dst in votes.elements())
    scores = dict.fromkeys(providers, 1 / len(providers))
    for _ in range(20):
        dangling_mass = sum(
            score for name, score in scores.items() if not out_degree[name]
        )
        next_scores = dict.fromkeys(
            providers, (0.15 + 0.85 * dangling_mass) / len(providers)
        )
        for (src, dst), count in votes.items():
            next_scores[dst] += 0.85 * scores[src] * count / out_degree[src]
        scores = next_scores

    result = provider_strength(spark, data_dir)
    assert result.columns == ["provider", "votes_cast", "votes_received", "strength"]
    rows = result.collect()
    assert sorted(row[:3] for row in rows) == sorted(
        (p, out_degree[p], in_degree[p]) for p in providers
    )
    assert {row.provider: row.strength for row in rows} == pytest.approx(
        scores, rel=1e-10
    )


def test_groups_of_identical_and_similar_providers_match_all_pairs_comparison(
    spark, tmp_path
):
    rates = {f"twin {i}": "1324354657" for i in range(70)}
    rates |= {"near": "1324354000", "near too": "1324354000", "far": "9182736450"}
    rates |= {"idle": "1212222222", "idle too": "1212222222"}
    offers = [
        dict(
            provider=name,
            snapshot_date=date(2024, 1, day),
            kwh_rate=f"0.3{digit}",
            zip=None,
        )
        for name, digits in rates.items()
        for day, digit in enumerate(digits, 1)
    ]
    data_dir = write_tables(tmp_path, market_snapshots=offers)
    groups = provider_repricing_groups(spark, data_dir)
    assert_matches_sql(groups, data_dir, PROVIDER_REPRICING_GROUPS)
    assert collect_row_counts(groups, "links", "group_size") == Counter(
        {(71, 72): 72, (0, 1): 3}
    )


def test_quantile_rank_error_is_within_one_percent(spark, data_dir):
    priced_offers = [
        row
        for row in stored_rows(data_dir, "market_snapshots")
        if row["price_sum_net"] is not None
    ]
    groups = group_rows(priced_offers, "feed", "snapshot_date", "consumption")
    estimates = approx_price_quantiles(spark, data_dir).collect()
    assert len(estimates) == len(groups)
    for row in estimates:
        prices = sorted(offer["price_sum_net"] for offer in groups[row[:3]])
        assert row.offers == len(prices) and row.p10 <= row.p50 <= row.p90
        for quantile, price in zip((0.1, 0.5, 0.9), row[4:], strict=True):
            first = bisect_left(prices, price) + 1
            last = bisect_right(prices, price)
            tolerance = row.offers / 100 + 1
            assert (
                first <= last
                and first - tolerance <= quantile * row.offers <= last + tolerance
            )


def test_approx_reach_is_close_to_exact_distinct_place_count(spark, data_dir):
    offers_with_provider = [
        row
        for row in stored_rows(data_dir, "market_snapshots")
        if row["provider"] is not None
    ]
    groups = group_rows(offers_with_provider, "commodity", "provider")
    estimates = approx_provider_reach(spark, data_dir).collect()
    assert len(estimates) == len(groups)
    for row in estimates:
        offers = groups[row.commodity, row.provider]
        top3 = [offer for offer in offers if offer["offer_rank"] <= 3]
        assert (row.offers, row.listed_days) == (
            len(offers),
            len(group_rows(offers, "snapshot_date")),
        )
        assert row.places == pytest.approx(
            len(group_rows(offers, "zip", "city")), rel=0.05
        )
        assert row.top3_places == pytest.approx(
            len(group_rows(top3, "zip", "city")), rel=0.05
        )


def test_sketch_size_is_bounded_at_high_cardinality(spark):
    market = spark.range(300_000).selectExpr(
        "'Gas' AS commodity",
        "'A' AS provider",
        "date_from_unix_date(int(id % 3)) AS snapshot_date",
        "string(id % 100000) AS zip",
        "string(NULL) AS city",
        "4 AS offer_rank",
    )
    daily_sketches = build_daily_reach_sketches(market)
    assert max(len(row.places) for row in daily_sketches.collect()) < 20_000
    (reach,) = merge_reach_sketches(daily_sketches).collect()
    assert (reach.places, reach.top3_places) == (pytest.approx(100_000, rel=0.05), 0)


def test_sample_contains_all_rows_for_ten_percent_of_places(spark, data_dir):
    sample = market_place_sample(spark, data_dir)
    places = group_rows(stored_rows(data_dir, "market_snapshots"), "zip", "city")
    sampled = set(collect_row_counts(sample, "zip", "city"))
    assert sampled and abs(len(sampled) - len(places) / 10) <= 1 + 1.2 * math.sqrt(
        len(places)
    )
    assert collect_row_counts(sample) == to_row_counts(
        (row for place in sampled for row in places[place]), sample.columns
    )


@pytest.mark.parametrize("count", [1, 3, 200])
def test_sampled_places_are_independent_of_row_order_and_duplicates(spark, count):
    rows = [dict(zip=str(i), city=None) for i in range(count)]
    first, second = (
        set(
            collect_row_counts(
                sample_places(make_df(spark, "market_snapshots", *variant)), "zip"
            )
        )
        for variant in (rows, rows[::-1] + rows[:1] * 50)
    )
    assert first and first == second
