"""Campaign reports on the impact and cost of stored bonuses."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    col,
    count,
    count_if,
    desc,
    lit,
    posexplode,
    when,
)

from bonusgrid.operators import pricing
from bonusgrid.operators.bands import FROM, UNTIL, band_contains
from bonusgrid.operators.ordered import running_totals
from bonusgrid.operators.placement import broadcast_if_small
from bonusgrid.operators.rankings import (
    first_per_rank,
    is_own_offer,
    place,
    place_households,
)
from bonusgrid.operators.relational import join_null_safe, keep_latest, union_all
from bonusgrid.plans.calculation.configuration import (
    Configuration,
    latest_internal_cost,
    is_available_on,
    with_commission,
)
from bonusgrid.plans.export.sheets import published_results, with_tariff
from bonusgrid.schemas import (
    CALCULATION_ID,
    CAMPAIGN_ID,
    EXACT_MONEY,
    MONEY_SUM,
    LOCATION_KEY,
    RUN_KEY,
)
from bonusgrid.settings import OWN_PROVIDER
from bonusgrid.sources.tables import read_market, read_results
from bonusgrid.sources.workspace import checkpoint, stage

_WIDE_MONEY_TYPE = "decimal(38,2)"


def compute_ranks_after_bonus(
    results: DataFrame,
    market: DataFrame,
    config: Configuration,
    own_provider: str = OWN_PROVIDER,
) -> DataFrame:
    """Rank each tariff in its feed's latest snapshot, before and after its latest bonus."""
    price = col("price_sum_net")
    competitors = stage(
        first_per_rank(keep_latest(market, ["feed"], "snapshot_date"))
        .filter(~is_own_offer(own_provider) & price.isNotNull())
        .select("feed", place(), "consumption", "snapshot_date", price)
    )
    bands = (
        keep_latest(results, [CALCULATION_ID], "date_calculated")
        .join(config.calculations.select(CALCULATION_ID, "feed"), CALCULATION_ID)
        .groupBy("feed", place(), CALCULATION_ID, "pid", FROM, UNTIL)
        .agg(F.max(pricing.total_bonus()).alias("bonus"))
    )
    group_key = (CALCULATION_ID, "pid", "feed", "place", "consumption", "snapshot_date")
    rankings = competitors.drop("price_sum_net").distinct()
    matched_bands = rankings.join(bands, ["feed", "place"]).filter(
        band_contains("consumption")
    )
    own_offers = (
        pricing.with_annual_price(with_tariff(matched_bands, config.tariffs))
        .filter(is_available_on(col("snapshot_date")) & col("own_price").isNotNull())
        .groupBy(*group_key)
        .agg(F.min("own_price").alias("own_price"), F.max("bonus").alias("bonus"))
    )
    # Sort own prices (before and after bonus) together with competitor prices. Own prices win ties.
    own_prices = array("own_price", col("own_price") - col("bonus"))
    own_rows = own_offers.select(
        "*", posexplode(own_prices).alias("with_bonus", "price")
    )
    rival_rows = competitors.withColumnRenamed("price_sum_net", "price")
    all_prices = union_all(
        [own_rows.withColumn("rival", lit(0)), rival_rows.withColumn("rival", lit(1))]
    )
    ranking_key = ["feed", "place", "consumption"]
    running_counts = running_totals(
        stage(all_prices), ranking_key, ["price", "rival"], {"cheaper": col("rival")}
    )

    def own_rank(with_bonus: int) -> Column:
        return F.max(when(col("with_bonus") == with_bonus, col("cheaper"))) + 1

    metric_columns = ("own_price", "bonus", "rank_before", "rank_after")
    return (
        running_counts.filter("rival = 0")
        .groupBy(*group_key, "own_price", "bonus")
        .agg(own_rank(0).alias("rank_before"), own_rank(1).alias("rank_after"))
        .select(
            CALCULATION_ID,
            "pid",
            "place.*",
            "consumption",
            "snapshot_date",
            *metric_columns,
        )
    )


def compute_payback_periods(results: DataFrame, config: Configuration) -> DataFrame:
    """Compute the payback period of each stored band at its minimum consumption."""
    lookup_key = [*RUN_KEY, "pid", "consumption"]
    bands = results.withColumn("consumption", col(FROM))
    # Margins and costs do not depend on the place, so look them up once per distinct key.
    distinct_keys = checkpoint(bands.select(*lookup_key).distinct())
    runs = (
        distinct_keys.select(*RUN_KEY)
        .distinct()
        .join(config.calculations, CALCULATION_ID)
    )
    margins = (
        pricing.with_annual_price(with_tariff(distinct_keys, config.tariffs))
        .filter(is_available_on(col("date_calculated")))
        .groupBy(*lookup_key)
        .agg(F.min("gross_margin").alias("gross_margin"))
    )
    margins_and_costs = (
        distinct_keys.join(margins, lookup_key, "left")
        .join(latest_internal_cost(runs, config.internal_costs), list(RUN_KEY), "left")
        .transform(with_commission, runs, config.commissions)
        .select(
            *lookup_key,
            pricing.yearly_margin().cast(EXACT_MONEY).alias("yearly_margin"),
            pricing.one_off_costs().alias("one_off"),
        )
    )
    margin = col("yearly_margin")
    upfront_cost = pricing.total_bonus() + col("one_off")
    return bands.join(broadcast_if_small(margins_and_costs), lookup_key).select(
        CALCULATION_ID,
        "date_calculated",
        "pid",
        *LOCATION_KEY,
        FROM,
        pricing.total_bonus().alias("bonus"),
        margin,
        upfront_cost.cast(MONEY_SUM).alias("upfront_cost"),
        when(margin > 0, upfront_cost.cast("double") / margin.cast("double")).alias(
            "payback_years"
        ),
    )


def summarise_campaign_bonuses(results: DataFrame, market: DataFrame) -> DataFrame:
    """Aggregate reach and bonuses for each campaign's latest results, per calculation and overall."""
    campaign_key = (CAMPAIGN_ID, "date_calculated")
    bonus = pricing.total_bonus()
    per_place = (
        published_results(results)
        .groupingSets(
            [
                [*campaign_key, CALCULATION_ID, *LOCATION_KEY],
                [*campaign_key, *LOCATION_KEY],
            ],
            *campaign_key,
            CALCULATION_ID,
            *LOCATION_KEY,
        )
        .agg(
            count("*").alias("bands"),
            count_if(bonus == 0).alias("zero_bands"),
            F.sum("nc").alias("nc"),
            F.sum("ib").alias("ib"),
            F.max(bonus).alias("bonus"),
        )
    )
    return (
        _with_households(per_place, market)
        .groupBy(CAMPAIGN_ID, CALCULATION_ID, "date_calculated")
        .agg(
            F.sum("bands").alias("bands"),
            F.sum("zero_bands").alias("zero_bands"),
            count("*").alias("places"),
            F.sum("households").alias("households"),
            (F.sum("nc").cast("double") / F.sum("bands")).alias("mean_nc"),
            (F.sum("ib").cast("double") / F.sum("bands")).alias("mean_ib"),
            F.max("bonus").alias("max_bonus"),
        )
    )


def compute_budget_curves(results: DataFrame, market: DataFrame) -> DataFrame:
    """Compute cumulative households and exposure per campaign, ordering places by lowest bonus."""
    bonuses = (
        published_results(results)
        .groupBy(CAMPAIGN_ID, *LOCATION_KEY)
        .agg(F.max(pricing.total_bonus()).alias("bonus"))
    )
    exposure = (col("bonus") * col("households")).cast(_WIDE_MONEY_TYPE)
    places = _with_households(bonuses, market).withColumn("exposure", exposure)
    order_by = [col("bonus"), desc("households"), *map(asc_nulls_last, LOCATION_KEY)]
    measures = {
        "place_no": lit(1),
        "running_households": col("households"),
        "running_exposure": col("exposure"),
    }
    return running_totals(places, [CAMPAIGN_ID], order_by, measures)


def rank_after_bonus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the rank each stored bonus achieves in the latest market snapshot."""
    config = Configuration.from_folder(spark, data_dir)
    return compute_ranks_after_bonus(
        read_results(spark, data_dir), read_market(spark, data_dir), config
    )


def bonus_payback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the payback period in years for each stored bonus, including one-off costs."""
    return compute_payback_periods(
        read_results(spark, data_dir), Configuration.from_folder(spark, data_dir)
    )


def campaign_bonus_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the summary metrics used for campaign approval."""
    return summarise_campaign_bonuses(
        read_results(spark, data_dir), read_market(spark, data_dir)
    )


def campaign_budget_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many households each campaign can cover for a given budget."""
    return compute_budget_curves(
        read_results(spark, data_dir), read_market(spark, data_dir)
    )


def _with_households(places: DataFrame, market: DataFrame) -> DataFrame:
    return join_null_safe(
        places, place_households(market), LOCATION_KEY, "left"
    ).fillna({"households": 0})
