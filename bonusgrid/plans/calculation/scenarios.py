"""What-if scenarios. Variants only expand the terms, so many can share one market scan."""

from collections.abc import Sequence
from datetime import date
from decimal import Decimal
from itertools import product
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    least,
    lit,
    posexplode,
    struct,
    when,
)

from bonusgrid.operators.placement import versions_per_broadcast
from bonusgrid.operators.pricing import MarginPolicy, is_alternative
from bonusgrid.operators.relational import keep_first, union_all
from bonusgrid.plans.calculation.engine import LISTING, Calculation
from bonusgrid.schemas import CALCULATION_ID, MONEY, MONEY_TOTAL
from bonusgrid.settings import RUN_DATE, TOP_RANK
from bonusgrid.sources.workspace import checkpoint

CAP_PERCENTS = (50, 100, 150)

SCALED_LIMITS = (
    "max_bonus_sum_percentage",
    "max_bonus_sum_abs",
    "max_bonus_nc_percentage",
    "max_bonus_nc_abs",
    "max_bonus_ib_abs",
)


class RuleChange(NamedTuple):
    """A change applied to all rules of a calculation. The defaults are a no-op."""

    cap_percent: int = 100
    step_percent: int = 100
    highest_rank_shift: int = 0
    lowest_rank_shift: int = 0


# Try slightly lower or higher caps, a smaller step, and a rank range narrowed from either end.
SEARCH_GRID = tuple(
    RuleChange(*params)
    for params in product((85, 100, 125), (20, 100), (0, 1), (-2, 0))
)


def scenario_targets(
    calculation: Calculation, changes: Sequence[RuleChange], *extra_columns: str
) -> DataFrame:
    """Return the calculation's targets for each rule change, tagged with a `change` struct."""

    def scale_by_percent(column: str, percent_field: str) -> Column:
        factor = col(f"change.{percent_field}").cast("decimal(4,0)") * lit(
            Decimal("0.01")
        )
        return col(column) * factor.cast("decimal(4,2)")

    def shift_rank(column: str) -> Column:
        return col(column) + col(f"change.{column}_shift")

    changes_array = array(*map(_as_struct, changes))
    scenario_prices = (
        calculation.ruled_prices()
        .select("*", posexplode(changes_array).alias("change_no", "change"))
        .withColumns(
            {
                **{
                    limit: scale_by_percent(limit, "cap_percent")
                    for limit in SCALED_LIMITS
                },
                "abssteps": ceil(scale_by_percent("abssteps", "step_percent"), 2).cast(
                    MONEY
                ),
                "highest_rank": shift_rank("highest_rank"),
                "lowest_rank": shift_rank("lowest_rank"),
            }
        )
    )
    terms = calculation.terms_under(scenario_prices, "change_no")
    matches = calculation.match(
        terms, calculation.competitors(*extra_columns, variants=len(changes))
    )
    targets = calculation.targets(matches, "change_no")
    return targets.withColumn("change", changes_array[col("change_no")])


def compare_caps(
    calculation: Calculation, percents: Sequence[int] = CAP_PERCENTS
) -> DataFrame:
    """Aggregate reach and bonus totals per calculation, with caps scaled to each percentage."""
    targets = scenario_targets(
        calculation, [RuleChange(cap_percent=value) for value in percents]
    )
    return targets.groupBy(CALCULATION_ID, "change.cap_percent").agg(
        count("*").alias("bands"),
        count_distinct("place").alias("places"),
        count_if(col("offer_rank") <= TOP_RANK).alias("top3_bands"),
        F.sum("nc").cast(MONEY_TOTAL).alias("nc_total"),
        F.sum("ib").cast(MONEY_TOTAL).alias("ib_total"),
    )


def score_changes(calculation: Calculation, changes: Sequence[RuleChange]) -> DataFrame:
    """Compute reach and cost per calculation and rule change.

    Each ranking counts once, weighted by its households. `top_households` sums the households of
    rankings where at least one tariff targets a top rank. `spend` is the cost of each ranking's
    largest bonus if all its households signed up.

    Changes are batched so that the terms for each market scan fit in a broadcast. Otherwise,
    every match would be shuffled once per change.
    """
    changes, batch_size = list(dict.fromkeys(changes)), versions_per_broadcast(
        calculation.terms
    )
    batches = (
        changes[start : start + batch_size]
        for start in range(0, len(changes), batch_size)
    )
    return union_all(checkpoint(_score_batch(calculation, batch)) for batch in batches)


def _score_batch(calculation: Calculation, changes: Sequence[RuleChange]) -> DataFrame:
    households = col("households")
    top_households = when(col("offer_rank") <= TOP_RANK, households).otherwise(0)
    return (
        scenario_targets(calculation, changes, "households")
        .groupBy(CALCULATION_ID, "change", "place", "consumption")
        .agg(
            F.max("households").alias("households"),
            F.min("offer_rank").alias("offer_rank"),
            F.max("needed").alias("bonus"),
        )
        .groupBy(CALCULATION_ID, "change")
        .agg(
            F.sum(top_households).alias("top_households"),
            F.sum(col("bonus").cast(MONEY) * households).alias("spend"),
        )
    )


def tune_rules(
    calculation: Calculation, grid: Sequence[RuleChange] = SEARCH_GRID
) -> DataFrame:
    """Select the change per calculation that maximises `top_households` without raising spend.

    The unchanged rules are always included as a baseline and win ties, so the recommendation is
    never worse than the current rules.
    """
    scores = score_changes(calculation, [RuleChange(), *grid])
    is_baseline = col("change") == _as_struct(RuleChange())

    def get_baseline(metric: str) -> Column:
        value = F.max(when(is_baseline, col(metric))).over(
            Window.partitionBy(CALCULATION_ID)
        )
        return coalesce(value, lit(0)).alias(f"current_{metric}")

    scores_with_baseline = scores.select(
        "*", get_baseline("top_households"), get_baseline("spend")
    )
    within_budget = scores_with_baseline.filter("spend <= current_spend")
    order_by = [desc("top_households"), "spend", is_baseline.desc(), "change"]
    metrics = ("top_households", "current_top_households", "spend", "current_spend")
    return keep_first(within_budget, [CALCULATION_ID], order_by).select(
        CALCULATION_ID, "change.*", *metrics
    )


def compare_policies(calculation: Calculation) -> DataFrame:
    """Compare each level's bonus under both margin policies and aggregate per calculation."""
    needed_bonus = col("needed").cast(MONEY)
    best_rank_bonus = F.min(struct("offer_rank", needed_bonus.alias("needed")))[
        "needed"
    ]
    bonus_aggs = (
        least(best_rank_bonus, F.min(when(is_alternative(policy), needed_bonus))).alias(
            policy.value
        )
        for policy in MarginPolicy
    )
    spend_margin_bonus, within_margin_bonus = (
        col(policy.value) for policy in MarginPolicy
    )
    return (
        calculation.candidates(calculation.match(calculation.terms))
        .groupBy(*LISTING, "consumption")
        .agg(*bonus_aggs)
        .groupBy(CALCULATION_ID)
        .agg(
            count("*").alias("levels"),
            count_if(within_margin_bonus < spend_margin_bonus).alias(
                "cheaper_within_margin"
            ),
            count_if(within_margin_bonus > spend_margin_bonus).alias(
                "dearer_within_margin"
            ),
            F.sum(spend_margin_bonus).cast(MONEY_TOTAL).alias("spend_margin_total"),
            F.sum(within_margin_bonus).cast(MONEY_TOTAL).alias("within_margin_total"),
        )
    )


def margin_policy_comparison(
    spark: SparkSession, data_dir: str, day: date = RUN_DATE
) -> DataFrame:
    """Estimate the cost impact of switching the margin policy."""
    return compare_policies(Calculation.from_folder(spark, data_dir, day))


def bonus_cap_scenarios(
    spark: SparkSession, data_dir: str, day: date = RUN_DATE
) -> DataFrame:
    """Report the impact on each calculation of lowering or raising the bonus caps by 50%."""
    return compare_caps(Calculation.from_folder(spark, data_dir, day))


def rule_tuning(spark: SparkSession, data_dir: str, day: date = RUN_DATE) -> DataFrame:
    """Find the caps, steps and rank targets that maximise reach within each calculation's spend."""
    return tune_rules(Calculation.from_folder(spark, data_dir, day))


def _as_struct(change: RuleChange) -> Column:
    fields = change._asdict().items()
    return struct(*(lit(value).cast("long").alias(name) for name, value in fields))
