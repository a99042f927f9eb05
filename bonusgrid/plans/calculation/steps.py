"""Intermediate calculation steps, for tracing how a bonus was derived."""

from datetime import date
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, greatest, least, lit, row_number

from bonusgrid.functions.money import clamp, round_down, round_up
from bonusgrid.functions.names import priced_commodity
from bonusgrid.operators import pricing
from bonusgrid.operators.bands import FROM, UNTIL
from bonusgrid.operators.ordered import running_totals
from bonusgrid.operators.rankings import place
from bonusgrid.operators.relational import keep_first_with_ties
from bonusgrid.plans.calculation import configuration
from bonusgrid.plans.calculation.configuration import Configuration
from bonusgrid.plans.calculation.diagnostics import (
    OFFER,
    cast_to_money,
    spell_out_place,
)
from bonusgrid.plans.calculation.engine import LIMITS, READY, Calculation
from bonusgrid.plans.calculation.job import ResultStore
from bonusgrid.schemas import (
    CALCULATION_ID,
    CAMPAIGN_ID,
    LOCATION_KEY,
    RUN_KEY,
    SNAPSHOT_KEY,
)
from bonusgrid.settings import RUN_DATE
from bonusgrid.sources.tables import read_market, read_results, read_tariffs
from bonusgrid.sources.workspace import new_scratch_path

LEVEL = (CALCULATION_ID, "pid", "place", "consumption")
STEP = Decimal("2.50")

_DERIVED_AMOUNTS = {"total_cap", "nc_cap", "sum_cap", "margin_cap", "needed", "nc"}
_RULE = ("area_type", "rule_until", "abssteps", "highest_rank", "lowest_rank")
_INTERNAL_COST = ("costmodelinternal_oneoff", "costmodelinternal_pa")
_COMMISSION = ("costmodelprovision_oneoff", "costmodelprovision_pa")


def rules_of_runs(
    spark: SparkSession, data_dir: str, day: date = RUN_DATE
) -> DataFrame:
    """Join each calculation on the run date to its deduplicated rules."""
    config = Configuration.from_folder(spark, data_dir)
    return (
        config.runs_on([day])
        .select(*RUN_KEY)
        .join(config.rules.distinct(), CALCULATION_ID)
    )


def tariffs_of_runs(
    spark: SparkSession, data_dir: str, day: date = RUN_DATE
) -> DataFrame:
    """Join each calculation to the tariffs available to it on the run date."""
    config = Configuration.from_folder(spark, data_dir)
    price_columns = ("basicrate", "basicrate_margin", "kwhrate", "kwhrate_margin")
    tariffs = configuration.valid_tariffs(config.runs_on([day]), config.tariffs)
    return tariffs.select(
        *RUN_KEY, "pid", "area_collection", *price_columns, FROM, UNTIL
    )


def internal_costs_of_runs(
    spark: SparkSession, data_dir: str, day: date = RUN_DATE
) -> DataFrame:
    """Join each calculation to all of its internal cost rows valid on the run date."""
    config = Configuration.from_folder(spark, data_dir)
    return configuration.valid_internal_costs(
        config.runs_on([day]), config.internal_costs
    )


def applied_costs_of_runs(
    spark: SparkSession, data_dir: str, day: date = RUN_DATE
) -> DataFrame:
    """Join each calculation to its latest internal cost row valid on the run date."""
    config = Configuration.from_folder(spark, data_dir)
    return configuration.latest_internal_cost(
        config.runs_on([day]), config.internal_costs
    )


def commissions_of_runs(
    spark: SparkSession, data_dir: str, day: date = RUN_DATE
) -> DataFrame:
    """Join each calculation to its commission bands valid on the run date."""
    config = Configuration.from_folder(spark, data_dir)
    return configuration.valid_commissions(config.runs_on([day]), config.commissions)


def results_with_valid_tariffs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each stored band to the tariff availability periods that contain its run date."""
    periods = read_tariffs(spark, data_dir).select("pid", *configuration.AVAILABILITY)
    results_with_periods = read_results(spark, data_dir).join(periods, "pid")
    return results_with_periods.filter(
        configuration.is_available_on(col("date_calculated"))
    )


def areas_on_sale(
    spark: SparkSession, data_dir: str, day: date = RUN_DATE
) -> DataFrame:
    """Return the area assignments active on the run date, per commodity."""
    config = Configuration.from_folder(spark, data_dir)
    return configuration.open_areas(config.assignments, config.definitions, day)


def snapshots_in_use(
    spark: SparkSession, data_dir: str, day: date = RUN_DATE
) -> DataFrame:
    """Return each calculation's input snapshot and its row count, or nulls if it has none."""
    calculation = Calculation.from_folder(spark, data_dir, day)
    row_counts = calculation.snapshot_rows.groupBy(*SNAPSHOT_KEY).agg(
        count("*").alias("offers")
    )
    return calculation.runs.join(row_counts, list(SNAPSHOT_KEY), "left").select(
        CALCULATION_ID, *row_counts.columns
    )


def offers_in_use(
    spark: SparkSession, data_dir: str, day: date = RUN_DATE
) -> DataFrame:
    """Return the market rows and columns that the calculations read on the run date."""
    offers = Calculation.from_folder(spark, data_dir, day).snapshot_rows
    return offers.select(*SNAPSHOT_KEY, *LOCATION_KEY, "provider", *OFFER)


def competing_offers(
    spark: SparkSession, data_dir: str, day: date = RUN_DATE
) -> DataFrame:
    """Return deduplicated input offers, excluding the retailer's own. Rank gaps are preserved."""
    offers = Calculation.from_folder(spark, data_dir, day).competitors()
    return offers.select(*SNAPSHOT_KEY, "place.*", *OFFER)


def offers_in_areas(
    spark: SparkSession, data_dir: str, day: date = RUN_DATE
) -> DataFrame:
    """Return one row per competing offer and active area containing its location."""
    offers = Calculation.from_folder(spark, data_dir, day).competitors()
    area_columns = ("area_collection", "area_type")
    areas = (
        areas_on_sale(spark, data_dir, day)
        .select(place(), "commodity", *area_columns)
        .distinct()
    )
    offers_with_commodity = offers.withColumn(
        "commodity", priced_commodity(col("feed"))
    )
    return offers_with_commodity.join(areas, ["place", "commodity"]).select(
        *SNAPSHOT_KEY, "place.*", *OFFER, *area_columns
    )


def offers_with_tariff(
    spark: SparkSession, data_dir: str, day: date = RUN_DATE
) -> DataFrame:
    """Join each competing offer to the tariffs whose band contains its consumption."""
    calculation = Calculation.from_folder(spark, data_dir, day)
    return _match_price_stage(calculation, calculation.price_list(), "tariff_until")


def offers_with_own_price(
    spark: SparkSession, data_dir: str, day: date = RUN_DATE
) -> DataFrame:
    """Return each match with the tariff's annual price at the offer's consumption."""
    calculation = Calculation.from_folder(spark, data_dir, day)
    return _match_price_stage(calculation, calculation.price_list(), "own_price")


def offers_with_common_rule(
    spark: SparkSession, data_dir: str, day: date = RUN_DATE
) -> DataFrame:
    """Return matches with their rule, or nulls, for calculations without area-type rules."""
    calculation = Calculation.from_folder(spark, data_dir, day)
    return _match_price_stage(
        calculation, _with_rules(calculation).filter("by_area_type IS NOT TRUE"), *_RULE
    )


def offers_with_area_rule(
    spark: SparkSession, data_dir: str, day: date = RUN_DATE
) -> DataFrame:
    """Return matches with their rule, or nulls, for calculations with area-type rules."""
    calculation = Calculation.from_folder(spark, data_dir, day)
    return _match_price_stage(
        calculation, _with_rules(calculation).filter("by_area_type"), *_RULE
    )


def offers_with_internal_cost(
    spark: SparkSession, data_dir: str, day: date = RUN_DATE
) -> DataFrame:
    """Return matches with their internal cost, excluding calculations that have none."""
    calculation = Calculation.from_folder(spark, data_dir, day)
    ready_prices = calculation.price_list().filter(col("status") == READY)
    return _match_price_stage(calculation, ready_prices, *_INTERNAL_COST)


def offers_with_commission(
    spark: SparkSession, data_dir: str, day: date = RUN_DATE
) -> DataFrame:
    """Return each match with its commission band, or nulls above the highest band."""
    calculation = Calculation.from_folder(spark, data_dir, day)
    bands = calculation.config.commissions
    prices = configuration.with_commission(
        calculation.price_list(), calculation.runs, bands
    )
    return _match_price_stage(calculation, prices, "commission_until", *_COMMISSION)


def offers_with_total_cap(
    spark: SparkSession, data_dir: str, day: date = RUN_DATE
) -> DataFrame:
    """Return matches that have a rule, with the rule's cap on the sum of both bonuses."""
    return _matches_with_caps(spark, data_dir, day, "own_price", "total_cap")


def offers_with_new_customer_cap(
    spark: SparkSession, data_dir: str, day: date = RUN_DATE
) -> DataFrame:
    """Return matches that have a rule, with the new-customer bonus cap."""
    return _matches_with_caps(spark, data_dir, day, "own_price", "nc_cap")


def offers_with_combined_cap(
    spark: SparkSession, data_dir: str, day: date = RUN_DATE
) -> DataFrame:
    """Return matches that have a rule, with the effective cap and the caps it is derived from."""
    return _matches_with_caps(
        spark, data_dir, day, "total_cap", "nc_cap", "max_bonus_ib_abs", "sum_cap"
    )


def offers_with_margin_cap(
    spark: SparkSession, data_dir: str, day: date = RUN_DATE
) -> DataFrame:
    """Return matches that have a rule, with the maximum bonus recoverable in the payback period."""
    return _matches_with_caps(spark, data_dir, day, "gross_margin", "margin_cap")


def reachable_offers(
    spark: SparkSession, data_dir: str, day: date = RUN_DATE
) -> DataFrame:
    """Return matches whose offer price can be met without exceeding the bonus cap."""
    return _select_distinct_matches(
        _matches(spark, data_dir, day).filter(pricing.is_reachable()),
        "own_price",
        "sum_cap",
    )


def allowed_offers(
    spark: SparkSession, data_dir: str, day: date = RUN_DATE
) -> DataFrame:
    """Return matches whose rank is a valid target under the rules."""
    return _select_distinct_matches(
        _matches(spark, data_dir, day).filter(pricing.is_allowed_rank()), "highest_rank"
    )


def candidate_bands(
    spark: SparkSession, data_dir: str, day: date = RUN_DATE
) -> DataFrame:
    """Return reachable, allowed matches as bands that still end at the tariff's upper bound."""
    limit_columns = (name for name in LIMITS if name != "highest_rank")
    rename_map = {"consumption": FROM, "tariff_until": UNTIL}
    return _select_distinct_matches(
        _candidates(spark, data_dir, day), *limit_columns
    ).withColumnsRenamed(rename_map)


def needed_bonuses(
    spark: SparkSession, data_dir: str, day: date = RUN_DATE
) -> DataFrame:
    """Return each candidate with the minimum bonus needed to match its price."""
    return _select_distinct_matches(
        _candidates(spark, data_dir, day), "own_price", "needed"
    )


def split_bonuses(
    spark: SparkSession, data_dir: str, day: date = RUN_DATE
) -> DataFrame:
    """Split each candidate's bonus into `nc` and `ib`. Rounding may push the sum above `needed`."""
    return _select_distinct_matches(
        pricing.with_bonus_split(_candidates(spark, data_dir, day)),
        "needed",
        "nc",
        "ib",
    )


def covering_bonuses(
    spark: SparkSession, data_dir: str, day: date = RUN_DATE
) -> DataFrame:
    """Return candidates whose two bonus components cover the needed bonus, with their sum."""
    valid_candidates = pricing.with_bonus_split(
        _candidates(spark, data_dir, day)
    ).filter(pricing.covers_needed_bonus())
    return _select_distinct_matches(
        valid_candidates.withColumn("granted", pricing.total_bonus()),
        "needed",
        "granted",
    )


def level_minimums(
    spark: SparkSession, data_dir: str, day: date = RUN_DATE
) -> DataFrame:
    """Return the best candidate rank and minimum bonus per tariff, location and consumption."""
    min_aggs = (F.min(name).alias(name) for name in ("offer_rank", "needed"))
    levels = _candidates(spark, data_dir, day).groupBy(*LEVEL).agg(*min_aggs)
    return cast_to_money(spell_out_place(levels), "needed")


def best_ranked_candidates(
    spark: SparkSession, data_dir: str, day: date = RUN_DATE
) -> DataFrame:
    """Return the best-ranked candidates per level, including ties."""
    return _select_distinct_matches(
        keep_first_with_ties(_candidates(spark, data_dir, day), LEVEL, ["offer_rank"]),
        "needed",
    )


def alternative_candidates(
    spark: SparkSession, data_dir: str, day: date = RUN_DATE
) -> DataFrame:
    """Return candidates that satisfy the `lowest_rank` threshold and the margin policy."""
    is_eligible = pricing.is_alternative(Calculation.policy)
    return _select_distinct_matches(
        _candidates(spark, data_dir, day).filter(is_eligible), "needed", "margin_cap"
    )


def shortlisted_candidates(
    spark: SparkSession, data_dir: str, day: date = RUN_DATE
) -> DataFrame:
    """Return the union of the best-ranked and alternative candidates."""
    return _select_distinct_matches(
        pricing.shortlist(_candidates(spark, data_dir, day), LEVEL, Calculation.policy),
        "needed",
    )


def cheapest_candidates(
    spark: SparkSession, data_dir: str, day: date = RUN_DATE
) -> DataFrame:
    """Return the shortlisted candidates with the smallest bonus, breaking ties by best rank."""
    return _select_distinct_matches(_targets(spark, data_dir, day), "needed")


def rebalanced_bonuses(
    spark: SparkSession, data_dir: str, day: date = RUN_DATE
) -> DataFrame:
    """Return the selected candidates with `nc` and `ib` rebalanced to sum to exactly `needed`."""
    return _select_distinct_matches(
        _targets(spark, data_dir, day), "needed", "nc", "ib"
    )


def closed_bands(spark: SparkSession, data_dir: str, day: date = RUN_DATE) -> DataFrame:
    """Return the band bounds for the run date. Each band ends just before the next one starts."""
    return stamped_results(spark, data_dir, day).drop(
        "nc", "ib", CAMPAIGN_ID, "date_calculated"
    )


def stamped_results(
    spark: SparkSession, data_dir: str, day: date = RUN_DATE
) -> DataFrame:
    """Compute the result rows for the run date as a dry run, without storing or billing them."""
    return Calculation.from_folder(spark, data_dir, day).bands()


def history_with_new_runs(
    spark: SparkSession, data_dir: str, day: date = RUN_DATE
) -> DataFrame:
    """Return the results history with the day's runs upserted, without modifying the source."""
    store = ResultStore(spark, new_scratch_path(spark, "calculation"))
    store.save(Calculation.from_folder(spark, data_dir, day), day)
    return store.results.read_over(read_results(spark, data_dir))


def offers_by_consumption(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each market offer a global row number, ordered by consumption."""
    order_by = ["consumption", "offer_id"]
    offers = read_market(spark, data_dir).select(*order_by)
    return running_totals(offers, [], order_by, {"position": lit(1)})


def band_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number the distinct band lower bounds within each run, tariff and location."""
    partition_keys = (*RUN_KEY, "pid", *LOCATION_KEY)
    position = (
        row_number()
        .over(Window.partitionBy(*partition_keys).orderBy(FROM))
        .cast("long")
    )
    lower_bounds = (
        read_results(spark, data_dir).select(*partition_keys, FROM).distinct()
    )
    return lower_bounds.withColumn("position", position)


def prices_rounded_up(
    spark: SparkSession, data_dir: str, step: Decimal = STEP
) -> DataFrame:
    """Round each market price up to a multiple of the bonus step."""
    rounded = round_up(col("price_sum_net"), lit(step)).alias("rounded")
    return read_market(spark, data_dir).select("offer_id", "price_sum_net", rounded)


def prices_rounded_down(
    spark: SparkSession, data_dir: str, step: Decimal = STEP
) -> DataFrame:
    """Round each market price down to a multiple of the bonus step."""
    rounded = round_down(col("price_sum_net"), lit(step)).alias("rounded")
    return read_market(spark, data_dir).select("offer_id", "price_sum_net", rounded)


def bonus_extremes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each offer's min and max bonus, and the basic rate covered by its instant bonus."""
    bonus_columns = ("nc_bonus", "i_bonus")
    basic_rate_paid = clamp(col("i_bonus"), lit(0), col("basic_rate"))
    min_max = (
        least(*bonus_columns).alias("smaller"),
        greatest(*bonus_columns).alias("larger"),
    )
    return read_market(spark, data_dir).select(
        "offer_id", *min_max, basic_rate_paid.alias("basic_rate_paid")
    )


def _with_rules(calculation: Calculation) -> DataFrame:
    return configuration.with_rule(calculation.price_list(), calculation.config.rules)


def _match_price_stage(
    calculation: Calculation, prices: DataFrame, *columns: str
) -> DataFrame:
    """Match offers to an intermediate price list, including the given columns from it."""
    return _select_distinct_matches(
        calculation.match(calculation.lookup(prices, *columns)), *columns
    )


def _matches_with_caps(
    spark: SparkSession, data_dir: str, day: date, *columns: str
) -> DataFrame:
    calculation = Calculation.from_folder(spark, data_dir, day)
    return _match_price_stage(
        calculation, pricing.with_caps(calculation.ruled_prices()), *columns
    )


def _matches(spark: SparkSession, data_dir: str, day: date) -> DataFrame:
    calculation = Calculation.from_folder(spark, data_dir, day)
    return calculation.match(calculation.terms)


def _candidates(spark: SparkSession, data_dir: str, day: date) -> DataFrame:
    calculation = Calculation.from_folder(spark, data_dir, day)
    return calculation.candidates(calculation.match(calculation.terms))


def _targets(spark: SparkSession, data_dir: str, day: date) -> DataFrame:
    calculation = Calculation.from_folder(spark, data_dir, day)
    return calculation.targets(calculation.match(calculation.terms))


def _select_distinct_matches(matches: DataFrame, *columns: str) -> DataFrame:
    """Select the match keys and the given columns, then deduplicate."""
    distinct_matches = matches.select(
        CALCULATION_ID, "pid", "place", *OFFER, *columns
    ).distinct()
    return cast_to_money(
        spell_out_place(distinct_matches), *_DERIVED_AMOUNTS.intersection(columns)
    )
