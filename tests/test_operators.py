import itertools
import random
import statistics
from collections import Counter

import pytest
from pyspark.sql.functions import (
    col,
    count,
    desc,
    greatest,
    least,
    lit,
    repeat,
    spark_partition_id,
    struct,
)
from pyspark.sql.types import StructType

from bonusgrid.operators import bands, graph, ordered, placement, relational, similarity
from bonusgrid.operators.rankings import ranked_offers
from bonusgrid.sources.tables import create_local_df
from tests.comparison import get_executed_plan, collect_row_counts

BANDS_SCHEMA = "key string, consumption_from long, consumption_until long, label long"


def table(spark, ddl: str, rows):
    schema = StructType.fromDDL(ddl)
    return create_local_df(
        spark, (dict(zip(schema.names, row, strict=True)) for row in rows), schema
    )


def edit_distance(left: str, right: str) -> int:
    costs = list(range(len(right) + 1))
    for i, left_char in enumerate(left, 1):
        prev_costs, costs = costs, [i]
        for j, right_char in enumerate(right):
            costs.append(
                min(
                    prev_costs[j] + (left_char != right_char),
                    prev_costs[j + 1] + 1,
                    costs[-1] + 1,
                )
            )
    return costs[-1]


def test_join_next_band_matches_values_below_lower_bound(spark):
    rules = [
        (None, 0, 3000, 1),
        (None, None, 9000, 2),
        (None, 5000, 9000, 3),
        (None, 0, None, 4),
    ]
    values = table(
        spark,
        "key string, consumption long",
        [(None, n) for n in (-5, 3000, 4000, 9001)],
    )
    joined = bands.join_next_band(
        values, table(spark, BANDS_SCHEMA, rules * 2), ["key"], "rule"
    )
    expected = [(-5, 1), (3000, 1), (4000, 3), (9001, None)]
    assert collect_row_counts(joined, "consumption", "label") == Counter(expected)


def test_overlapping_pairs_match_brute_force(spark):
    rng = random.Random(1)
    rows = [
        (rng.choice(["a", None]), rng.randrange(30), rng.randrange(30), n)
        for n in range(80)
    ]
    pairs = bands.overlapping_pairs(
        table(spark, BANDS_SCHEMA, [*rows, ("a", None, 5, -1)]), ["key"]
    )
    labels = (least("a.label", "b.label"), greatest("a.label", "b.label"))
    assert collect_row_counts(
        pairs.select(*labels, "overlap_from", "overlap_until")
    ) == Counter(
        (a[3], b[3], max(a[1], b[1]), min(a[2], b[2]))
        for a, b in itertools.combinations(rows, 2)
        if a[0] == b[0] and max(a[1], b[1]) <= min(a[2], b[2])
    )


def test_running_totals_accumulate_across_partitions(spark, settings_of):
    settings_of({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    rows = [("big" if n % 9 else None, n, n % 7 - 2) for n in range(500)]
    df = table(spark, "key string, n long, amount long", rows)
    totals = ordered.running_totals(df, ["key"], [desc("n")], {"total": col("amount")})
    assert collect_row_counts(totals, "n", "total") == Counter(
        (n, sum(row[2] for row in rows[n:] if row[0] == key)) for key, n, _ in rows
    )
    assert (
        max(collect_row_counts(totals.select(spark_partition_id())).values())
        < len(rows) / 4
    )


@pytest.mark.parametrize("spread", [3, 40, 2000])
def test_one_pass_and_two_pass_medians_are_exact(spark, spread):
    rng = random.Random(5)
    groups = {
        n: [500 + rng.randint(-spread, spread) for _ in range(n)] for n in range(1, 40)
    }
    df = table(
        spark, "key long, price long", [(k, v) for k, vs in groups.items() for v in vs]
    )
    expected = Counter(
        (key, statistics.median_low(prices), statistics.median(prices))
        for key, prices in groups.items()
    )
    for median_bounds in (
        ordered.middle_prices(df, ["key"], "price", count("*")),
        ordered.middle_prices_of_large_groups(df, ["key"], "price"),
    ):
        assert (
            collect_row_counts(
                median_bounds.select("key", "lower_middle", ordered.median())
            )
            == expected
        )


def test_salted_join_distributes_skewed_key_and_preserves_rows(
    spark, settings_of, monkeypatch
):
    monkeypatch.setattr(placement, "HARMLESS_GROUP_ROWS", 20)
    settings_of({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    skewed_df = spark.range(2000).selectExpr("greatest(id - 1989, 0) AS key", "id")
    joined = placement.salted_join(skewed_df, "key")(
        spark.range(11).selectExpr("id AS key", "-id AS x")
    )
    assert collect_row_counts(joined, "id", "x") == Counter(
        (n, min(1989 - n, 0)) for n in range(2000)
    )
    assert max(collect_row_counts(joined.select(spark_partition_id())).values()) < 600


def test_connected_components_span_arrow_batches(spark, settings_of):
    settings_of({"spark.sql.execution.arrow.maxRecordsPerBatch": "7"})
    nodes = [f"n{number:03}" for number in range(400)]
    random.Random(2).shuffle(nodes)
    chain = nodes[:300]
    star = nodes[300:395]
    isolated = nodes[395:]
    edges = [
        *itertools.pairwise(chain),
        *((star[0], leaf) for leaf in star),
        (isolated[0], isolated[0]),
    ]
    nodes_df = table(spark, "node string", zip(nodes, strict=True))
    labelled_df = graph.with_component(
        nodes_df, "node", table(spark, "a string, b string", edges * 2), "root"
    )
    components = [chain, star, *([node] for node in isolated)]
    assert collect_row_counts(labelled_df) == Counter(
        (node, min(component)) for component in components for node in component
    )


def test_edit_distance_join_finds_all_pairs_within_threshold(spark):
    rng = random.Random(3)
    words = sorted(
        {"".join(rng.choices("abł", k=rng.randrange(10))) for _ in range(260)}
    )
    left = table(
        spark, "block long, word string, a string", [(1, word, word) for word in words]
    )
    joined = similarity.join_within_edits(
        left, left.withColumnRenamed("a", "b"), "block", "word", 2
    )
    distances = (
        (a, b, edit_distance(a, b)) for a, b in itertools.product(words, words)
    )
    assert collect_row_counts(joined, "a", "b", "distance") == Counter(
        row for row in distances if row[2] <= 2
    )


@pytest.mark.parametrize("crowd", [3, 64])
def test_self_join_emits_each_pair_once_per_key_regardless_of_tile_size(spark, crowd):
    rng = random.Random(4)
    member_days = {
        member: set(rng.sample(range(14), rng.randrange(9))) for member in range(40)
    }
    df = table(
        spark,
        "member long, day long",
        [(m, day) for m in member_days for day in member_days[m]],
    )
    expected = Counter(
        {
            (a, b): len(member_days[a] & member_days[b])
            for a, b in itertools.combinations(member_days, 2)
        }
    )
    pairs = similarity.self_join_pairs(df, "day", "member", crowd)
    assert (
        collect_row_counts(pairs.select("a.member", "b.member").toDF("a", "b"))
        == expected
    )


def test_cross_party_overlaps_exclude_same_party_pairs(spark):
    bands_df = spark.range(20_001).selectExpr(
        "1 AS key",
        "sign(id) AS party",
        "-id AS consumption_from",
        "id AS consumption_until",
    )
    assert bands.cross_party_overlaps(
        bands_df.filter("party = 1"), ["key"], "party"
    ).isEmpty()
    assert bands.cross_party_overlaps(bands_df, ["key"], "party").count() == 20_000


def test_broadcasts_only_when_measured_size_is_below_threshold(
    spark, settings_of, monkeypatch
):
    settings_of({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    lookup_df = spark.range(100).withColumn("nested", struct(repeat(lit("x"), 1000)))

    def get_join_plan(max_bytes: int) -> str:
        monkeypatch.setattr(placement, "BROADCAST_BYTES", max_bytes)
        return get_executed_plan(
            spark.range(1000).join(placement.broadcast_if_small(lookup_df), "id")
        )

    assert "BroadcastHashJoin" in get_join_plan(200_000)
    assert "Broadcast" not in get_join_plan(50_000)


@pytest.mark.parametrize(("places", "thinned_first"), [(1, True), (5_000, False)])
def test_skewed_ranking_is_partially_deduplicated_before_shuffle(
    spark, places, thinned_first
):
    market = spark.range(0, 50_000, numPartitions=4).selectExpr(
        "id AS offer_id",
        f"string(id % {places}) AS zip",
        "zip AS city",
        "zip AS feed",
        "length(zip) AS consumption",
        "date_from_unix_date(length(zip)) AS snapshot_date",
        "id DIV 10000 AS offer_rank",
    )
    offers = ranked_offers(market)
    assert (", 1, Partial" in get_executed_plan(offers)) == thinned_first
    assert offers.count() == 5 * places


def test_key_filter_handles_large_and_empty_key_lists(spark):
    df = spark.range(3000).selectExpr("id", "string(id % 3) AS rest")
    keys = [(number, "0") for number in range(1200)]
    assert df.filter(relational.key_in(df, ["id", "rest"], keys)).count() == 400
    assert df.filter(~relational.key_in(df, ["id", "rest"], [])).count() == 3000
