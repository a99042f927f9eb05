"""Diagnostic reports on a calculation's matches, dropped rows and target offers."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    lit,
    when,
)

from bonusgrid.operators import pricing
from bonusgrid.operators.rankings import place
from bonusgrid.operators.relational import union_all
from bonusgrid.plans.calculation.configuration import (
    open_areas,
    rule_styles,
    valid_commissions,
    valid_internal_costs,
    valid_tariffs,
    with_commission,
    with_rule,
)
from bonusgrid.plans.calculation.engine import LIMITS, READY, Calculation
from bonusgrid.schemas import CALCULATION_ID, EXACT_MONEY, MONEY, SNAPSHOT_KEY
from bonusgrid.settings import RUN_DATE
from bonusgrid.sources.workspace import stage

OFFER = ("consumption", "offer_rank", "price_sum_net")


def distinct_matches(
    calculation: Calculation, offers: DataFrame | None = None
) -> DataFrame:
    """Match each competitor offer to the tariffs available for its location and consumption."""
    price_cols = ("tariff_until", "own_price", "gross_margin")
    matches = calculation.match(
        calculation.lookup(calculation.price_list(), *price_cols), offers
    )
    return matches.select(
        CALCULATION_ID, "pid", "place", "area.area_type", *OFFER, *price_cols
    ).distinct()


def distinct_caps(
    calculation: Calculation, offers: DataFrame | None = None
) -> DataFrame:
    """Return the distinct matches that have a usable rule, with their limits and caps."""
    matches = calculation.match(calculation.terms, offers)
    return matches.select(CALCULATION_ID, "pid", "place", *OFFER, *LIMITS).distinct()


def spell_out_place(df: DataFrame) -> DataFrame:
    """Flatten the `place` struct into `zip` and `city`, preserving column order."""
    return df.select(*("place.*" if name == "place" else name for name in df.columns))


def cast_to_money(df: DataFrame, *columns: str) -> DataFrame:
    """Cast intermediate amounts to the `MONEY` type used for storage."""
    return df.withColumns({name: col(name).cast(MONEY) for name in columns})


def offer_tariff_match(
    spark: SparkSession, data_dir: str, day: date = RUN_DATE
) -> DataFrame:
    """Report competitor offers with the retailer's matching tariffs at the same consumption."""
    return spell_out_place(
        distinct_matches(Calculation.from_folder(spark, data_dir, day))
    )


def bonus_caps(spark: SparkSession, data_dir: str, day: date = RUN_DATE) -> DataFrame:
    """Report each matched offer with its rule and bonus caps."""
    caps = spell_out_place(distinct_caps(Calculation.from_folder(spark, data_dir, day)))
    return cast_to_money(caps, "nc_cap", "sum_cap", "margin_cap")


def bonus_target_offers(
    spark: SparkSession, data_dir: str, day: date = RUN_DATE
) -> DataFrame:
    """Report the competitor offer each bonus targets and flag soft limit violations."""
    calculation = Calculation.from_folder(spark, data_dir, day)
    offers = calculation.competitors("provider", "tariff_name")
    targets = calculation.targets(calculation.match(calculation.terms, offers))
    needed, ib = col("needed"), col("ib")
    violations = {
        "over_margin": needed > col("margin_cap"),
        "over_sum_cap": needed > col("sum_cap"),
        "below_lowest_rank": col("offer_rank") > col("lowest_rank"),
        "ib_outside_limits": (ib < col("min_bonus_ib_abs"))
        | (ib > col("max_bonus_ib_abs")),
    }
    offer_cols = (
        "consumption",
        "offer_rank",
        "provider",
        "tariff_name",
        "price_sum_net",
    )
    bonus_cols = ("own_price", "margin_cap", "needed", "nc", "ib")
    flags = (
        coalesce(pred, lit(False)).alias(name) for name, pred in violations.items()
    )
    report = targets.select(
        CALCULATION_ID, "pid", "place.*", *offer_cols, *bonus_cols, *flags
    )
    return cast_to_money(report, "margin_cap", "needed")


def unreachable_levels(
    spark: SparkSession, data_dir: str, day: date = RUN_DATE
) -> DataFrame:
    """Report the shortfall per location and consumption where no allowed bonus matches an offer."""
    calculation = Calculation.from_folder(spark, data_dir, day)
    is_allowed = pricing.is_allowed_rank()
    group_keys = (CALCULATION_ID, "pid", "place", "consumption")
    reason = (
        when(col("allowed") == 0, "no_allowed_rank")
        .when(col("shortfall").isNull(), "missing_value")
        .otherwise("cap_too_low")
    )
    return (
        calculation.match(calculation.terms)
        .groupBy(*group_keys)
        .agg(
            count_distinct("offer_rank").alias("ranks"),
            F.min(when(is_allowed, pricing.shortfall().cast(EXACT_MONEY))).alias(
                "shortfall"
            ),
            count_if(is_allowed).alias("allowed"),
        )
        .filter(col("shortfall").isNull() | (col("shortfall") > 0))
        .select(*group_keys, "ranks", "shortfall", reason.alias("reason"))
        .transform(spell_out_place)
    )


def rule_band_coverage(
    spark: SparkSession, data_dir: str, day: date = RUN_DATE
) -> DataFrame:
    """Report rule and commission band coverage for each matched consumption.

    A consumption is within a band (`inside`), falls back to the next higher band (`borrowed`) or
    has no band (`none`).
    """
    calculation = Calculation.from_folder(spark, data_dir, day)
    config = calculation.config

    def band_state(prefix: str) -> Column:
        return (
            when(col(f"{prefix}_until").isNull(), "none")
            .when(col(f"{prefix}_from") <= col("consumption"), "inside")
            .otherwise("borrowed")
            .alias(f"{prefix}_state")
        )

    group_keys = (CALCULATION_ID, "area_type", "consumption")
    band_cols = (
        "rule_until",
        band_state("rule"),
        "commission_until",
        band_state("commission"),
    )
    return (
        distinct_matches(calculation)
        .groupBy(*group_keys)
        .agg(count("*").alias("matched_rows"), count_distinct("place").alias("places"))
        .withColumn("date_calculated", lit(calculation.days[0]))
        .transform(with_rule, config.rules)
        .transform(with_commission, calculation.runs, config.commissions)
        .select(*group_keys, "matched_rows", "places", *band_cols)
    )


def calculation_funnel(
    spark: SparkSession, data_dir: str, day: date = RUN_DATE
) -> DataFrame:
    """Count the rows remaining after each stage, per calculation."""
    calculation = Calculation.from_folder(spark, data_dir, day)
    offers = calculation.colocated(stage(calculation.competitors()))
    is_reachable = pricing.is_reachable()
    grouped_caps = distinct_caps(calculation, offers).groupBy(CALCULATION_ID)
    return _join_calculation_counts(
        calculation,
        _count_snapshot_rows(calculation, calculation.snapshot_rows, "snapshot_rows"),
        _count_snapshot_rows(calculation, offers, "competitor_rows"),
        _count_per_calculation(distinct_matches(calculation, offers), "matched_rows"),
        grouped_caps.agg(
            count("*").alias("ruled_rows"),
            count_if(is_reachable).alias("reachable_rows"),
            count_if(is_reachable & pricing.is_allowed_rank()).alias("allowed_rows"),
        ),
        _count_per_calculation(
            calculation.targets(calculation.match(calculation.terms, offers)),
            "result_rows",
        ),
    )


def preflight(calculation: Calculation) -> DataFrame:
    """Report each calculation's input counts and first missing input. Requires a single date."""
    config = calculation.config
    runs = calculation.runs
    (day,) = calculation.days
    location_counts = (
        open_areas(config.assignments, config.definitions, day)
        .groupBy("commodity")
        .agg(count_distinct(place()).alias("places"))
    )
    input_counts = _join_calculation_counts(
        calculation,
        _count_snapshot_rows(calculation, calculation.snapshot_rows, "offers"),
        _count_per_calculation(config.rules.distinct(), "rules"),
        _count_per_calculation(valid_tariffs(runs, config.tariffs), "tariffs"),
        _count_per_calculation(
            valid_internal_costs(runs, config.internal_costs), "internal_costs"
        ),
        _count_per_calculation(
            valid_commissions(runs, config.commissions), "commission_bands"
        ),
        runs.join(location_counts, "commodity").select(CALCULATION_ID, "places"),
    )
    status = (
        when(col("status") != READY, col("status"))
        .when(col("rules") == 0, "no_rules")
        .when(col("tariffs") == 0, "no_tariffs")
        .when(col("places") == 0, "no_places")
        .otherwise(READY)
    )
    market_cols = ("commodity", "snapshot_date", "offers")
    config_cols = (
        "rules",
        "by_area_type",
        "tariffs",
        "internal_costs",
        "commission_bands",
        "places",
    )
    return (
        runs.join(input_counts, CALCULATION_ID)
        .join(rule_styles(config.rules), CALCULATION_ID, "left")
        .fillna({"by_area_type": False})
        .select(CALCULATION_ID, *market_cols, *config_cols, status.alias("status"))
    )


def calculation_preflight(
    spark: SparkSession, data_dir: str, day: date = RUN_DATE
) -> DataFrame:
    """Report, before a run, which calculations would fail or return no rows, and why."""
    return preflight(Calculation.from_folder(spark, data_dir, day))


def _count_per_calculation(df: DataFrame, count_col: str) -> DataFrame:
    return df.groupBy(CALCULATION_ID).agg(count("*").alias(count_col))


def _count_snapshot_rows(
    calculation: Calculation, offers: DataFrame, count_col: str
) -> DataFrame:
    counts = offers.groupBy(*SNAPSHOT_KEY).agg(count("*").alias(count_col))
    return calculation.runs.join(counts, list(SNAPSHOT_KEY)).select(
        CALCULATION_ID, count_col
    )


def _join_calculation_counts(calculation: Calculation, *counts: DataFrame) -> DataFrame:
    """Combine the counts into one row per calculation, filling missing counts with 0."""
    unioned = union_all([calculation.runs.select(CALCULATION_ID), *counts])
    totals = (coalesce(F.sum(name), lit(0)).alias(name) for name in unioned.columns[1:])
    return unioned.groupBy(CALCULATION_ID).agg(*totals)
