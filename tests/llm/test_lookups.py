import pytest
from pyspark.sql.functions import spark_partition_id

from bonusgrid.llm import lookups
from bonusgrid.llm.lookups import salted_lookup_join
from tests.comparison import collect_row_counts


@pytest.fixture
def rows(spark):
    """Return a skewed DataFrame in which half of the rows have join key 0.

    Key 99 is also skewed. Neither 99 nor null has a match in the lookup table.
    """
    key_expr = "CASE WHEN id % 2 = 0 THEN 0 WHEN id % 8 = 1 THEN 99 WHEN id % 32 != 3 THEN id % 60 END"
    return spark.range(4_000).selectExpr(f"{key_expr} AS key", "id div 4 AS value")


@pytest.fixture
def partners(spark):
    return spark.range(51).selectExpr("nullif(id, 50) AS key", "-id AS partner")


@pytest.mark.parametrize("how", ["inner", "left"])
@pytest.mark.parametrize("part_rows", [50, 5_000])
def test_salted_join_matches_unsalted_join(rows, partners, monkeypatch, part_rows, how):
    monkeypatch.setattr(lookups, "FEWEST_ROWS_PER_PART", part_rows)
    expected_df = rows.join(partners, "key", how)
    actual_df = salted_lookup_join(
        rows, partners, ["key"], keep_unmatched=how == "left"
    )
    assert sorted(actual_df.columns) == sorted(expected_df.columns)
    assert collect_row_counts(actual_df, *expected_df.columns) == collect_row_counts(
        expected_df
    )


def test_spreads_skewed_key_across_partitions(rows, partners, monkeypatch, settings_of):
    monkeypatch.setattr(lookups, "FEWEST_ROWS_PER_PART", 50)
    settings_of(
        {
            "spark.sql.adaptive.enabled": False,
            "spark.sql.autoBroadcastJoinThreshold": -1,
        }
    )
    joined_df = salted_lookup_join(rows, partners, ["key"]).withColumn(
        "task", spark_partition_id()
    )
    partition_counts = collect_row_counts(joined_df.filter("key = 0"), "task")
    assert partition_counts.total() == 2_000 and max(partition_counts.values()) < 600


def test_empty_input_returns_no_rows(rows, partners):
    assert salted_lookup_join(rows.filter("false"), partners, ["key"]).isEmpty()
