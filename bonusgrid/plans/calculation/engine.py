"""The bonus calculation as a pipeline of DataFrame transformations.

Prices and caps depend on the tariff, area type and consumption, but not on the location or the
competitor, so they are computed once in a small lookup table, `terms`. Market data is shuffled
once, by location (`place`), and joined to the terms through the area assignments. Deduplication,
target selection and band construction all reuse that partitioning. One additional scan collects
the snapshot statistics (`census`) needed up front. Each offer joins to every run that reads it
and every tariff available at its location, so the shuffle is sized by the estimated join output.
"""

from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass, field
from datetime import date, timedelta
from functools import cached_property, partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, date_add, explode, lit, struct, when

from bonusgrid.operators import pricing
from bonusgrid.operators.bands import FROM, UNTIL, close_bands, band_contains
from bonusgrid.operators.placement import (
    FanOut,
    broadcast_if_small,
    try_colocate_with_counts,
    colocate_or_spread,
    is_skewed,
    max_join_pairs,
    estimate_group_sizes,
    split_skewed_groups,
)
from bonusgrid.operators.pricing import MarginPolicy
from bonusgrid.operators.rankings import first_per_rank, is_own_offer, place, place_hash
from bonusgrid.operators.relational import key_in, latest_dates
from bonusgrid.plans.calculation.configuration import (
    Configuration,
    in_open_collections,
    latest_internal_cost,
    valid_tariffs,
    with_commission,
    with_rule,
)
from bonusgrid.schemas import (
    CALCULATION_ID,
    CAMPAIGN_ID,
    LOCATION_KEY,
    RESULTS_SCHEMA,
    RUN_KEY,
    SNAPSHOT_KEY,
)
from bonusgrid.settings import OWN_PROVIDER, RUN_DATE
from bonusgrid.sources.tables import create_local_df, read_market
from bonusgrid.sources.workspace import stage

READY = "ready"
NO_SNAPSHOT = "no_snapshot"
NO_INTERNAL_COST = "no_internal_cost"

# Join key between offers and terms.
MATCH = (*SNAPSHOT_KEY, "consumption", "area")
# Identifies one tariff at one location in one run. Bands are ordered within this key.
LISTING = ("pid", "place", *RUN_KEY, CAMPAIGN_ID)
# Tariff and rule columns required for target selection.
LIMITS = (
    "tariff_until",
    "own_price",
    "abssteps",
    "min_bonus_ib_abs",
    "max_bonus_ib_abs",
    "highest_rank",
    "lowest_rank",
    "nc_cap",
    "sum_cap",
    "margin_cap",
)

_SIZE_COLUMNS = ("offers", "most_at_a_place")
_RANKING = ("consumption", "place", *SNAPSHOT_KEY)
# Uniquely identifies an offer within a snapshot and location after deduplication.
_POSITION = ("consumption", "offer_rank")


def with_snapshot(runs: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Add each run's `snapshot_date`: the run date, falling back to the previous day, or null."""
    eligible_run_dates = explode(array("snapshot_date", date_add("snapshot_date", 1)))
    latest_snapshots = (
        snapshots.select(*SNAPSHOT_KEY)
        .distinct()
        .withColumn("date_calculated", eligible_run_dates)
        .transform(latest_dates, ["feed", "date_calculated"], "snapshot_date")
    )
    return runs.join(latest_snapshots, ["feed", "date_calculated"], "left")


def usable_snapshot_dates(days: Sequence[date]) -> list[date]:
    """Return the snapshot dates that runs on the given days may read."""
    return sorted({*days, *(day - timedelta(days=1) for day in days)})


def compute_snapshot_stats(market: DataFrame) -> DataFrame:
    """Return, per snapshot, one row for each distinct `consumption` and one row with the total
    offer count (`offers`) and the maximum count per location (`most_at_a_place`)."""
    level_key = [*SNAPSHOT_KEY, "consumption"]
    place_key = [*SNAPSHOT_KEY, "place"]
    place_offer_count = when(col("place").isNotNull(), col("count"))
    return (
        market.withColumn("place", place_hash())
        .groupingSets([level_key, place_key], *level_key, "place")
        .count()
        .groupBy(*level_key)
        .agg(
            F.sum(place_offer_count).alias("offers"),
            F.max(place_offer_count).alias("most_at_a_place"),
        )
    )


def to_bands(targets: DataFrame, *extra_cols: str) -> DataFrame:
    """Convert targets per consumption level into result rows with contiguous bands."""
    band_starts = targets.withColumnRenamed("consumption", FROM)
    bands = close_bands(band_starts, LISTING, "tariff_until", ties=["nc", "ib"])
    return bands.select("*", "place.*").select(*RESULTS_SCHEMA.names, *extra_cols)


@dataclass(frozen=True)
class Calculation:
    """All calculations of a configuration on one or more days.

    `skip` lists the runs to exclude as (day, calculation id) pairs. Pass up-to-date snapshot
    statistics as `known_census` to avoid recomputing them.
    """

    market: DataFrame
    config: Configuration
    days: Sequence[date]
    own_provider: str = OWN_PROVIDER
    policy: MarginPolicy = MarginPolicy.SPEND_MARGIN
    skip: Sequence[tuple] = ()
    known_census: DataFrame | None = field(default=None, kw_only=True)

    @classmethod
    def from_folder(
        cls, spark: SparkSession, data_dir: str, day: date = RUN_DATE, **options
    ) -> "Calculation":
        config = Configuration.from_folder(spark, data_dir)
        return cls(read_market(spark, data_dir), config, [day], **options)

    @cached_property
    def census(self) -> DataFrame:
        """Statistics for the snapshots that the runs may read."""
        if self.known_census is not None:
            return self.known_census
        recent_offers = self.market.filter(
            col("snapshot_date").isin(usable_snapshot_dates(self.days))
        )
        return stage(compute_snapshot_stats(recent_offers))

    @cached_property
    def run_list(self) -> list[dict]:
        """One entry per run: its calculation's arguments, snapshot, internal cost and `status`."""
        return [row.asDict() for row in self._planned_runs.collect()]

    @cached_property
    def runs(self) -> DataFrame:
        """`run_list` as a DataFrame."""
        schema = self._planned_runs.drop(*_SIZE_COLUMNS).schema
        return create_local_df(self.market.sparkSession, self.run_list, schema)

    def ready_runs(self) -> list[tuple[date, int]]:
        """Return the keys of the runs that can be calculated. All other runs count as failed."""
        ready = (run for run in self.run_list if run["status"] == READY)
        return [(run["date_calculated"], run[CALCULATION_ID]) for run in ready]

    @cached_property
    def snapshot_rows(self) -> DataFrame:
        """Market rows for the snapshots in use. All other partitions are pruned."""
        return self.snapshot_rows_for(self.days)

    def snapshot_rows_for(self, days: Sequence[date]) -> DataFrame:
        """Return the market rows for the snapshots used by runs on the given days."""
        return self.market.filter(
            key_in(self.market, SNAPSHOT_KEY, self._snapshots_for(days))
        )

    def competitors(
        self, *extra_cols: str, rows: DataFrame | None = None, variants: int = 1
    ) -> DataFrame:
        """Return the competitor offers in the snapshots in use, or in the subset `rows`.

        Deduplication runs before the retailer's own offers are filtered out, so a duplicate cannot
        take a rank the retailer holds. `variants` is the number of versions of the terms that the
        offers will be joined to.
        """
        if rows is None:
            return self._competing(self._by_place(self.days, variants), *extra_cols)
        offers = _with_place_key(rows)
        fan_out = partial(self._fan_out, self.days, variants)
        sizes = estimate_group_sizes(offers, ["place"])
        return self._competing(_repartition_offers(offers, sizes, fan_out), *extra_cols)

    def colocated(self, offers: DataFrame, variants: int = 1) -> DataFrame:
        """Repartition any subset of `competitors` by `place`, allowing for the join fan-out."""
        fan_out = partial(self._fan_out, self.days, variants)
        return colocate_or_spread(offers, ["place"], _POSITION, fan_out)

    def memberships(self) -> DataFrame:
        """Map each location to its areas. An `area` is a struct of collection and area type."""
        area = struct("area_collection", "area_type").alias("area")
        return self.config.assignments.select(place(), area).distinct()

    def price_list(self) -> DataFrame:
        """Price each run's available tariffs for every area and quoted consumption level."""
        config = self.config
        snapshot_filter = key_in(
            self.census, SNAPSHOT_KEY, self._snapshots_for(self.days)
        )
        levels = (
            self.census.filter(snapshot_filter).select("feed", "consumption").distinct()
        )
        areas = config.assignments.select("area_collection", "area_type").distinct()
        return (
            valid_tariffs(
                self.runs.filter(col("status") != NO_SNAPSHOT), config.tariffs
            )
            .transform(in_open_collections, config.definitions)
            .join(levels, "feed")
            .filter(band_contains("consumption"))
            .withColumnRenamed(UNTIL, "tariff_until")
            .drop(FROM)
            .transform(pricing.with_annual_price)
            .join(areas, "area_collection")
            .withColumn("area", struct("area_collection", "area_type"))
        )

    def ruled_prices(self) -> DataFrame:
        """Join rules and costs to the ready runs' prices, dropping rows without a usable rule."""
        return (
            self.price_list()
            .filter(col("status") == READY)
            .transform(with_rule, self.config.rules)
            .filter(col("abssteps") > 0)
            .transform(with_commission, self.runs, self.config.commissions)
        )

    @cached_property
    def terms(self) -> DataFrame:
        """Lookup table of prices, limits and caps under the configured rules."""
        return self.terms_under(self.ruled_prices())

    def terms_under(self, ruled_prices: DataFrame, *variant_cols: str) -> DataFrame:
        """Build the terms for possibly modified rules, with versions keyed by `variant_cols`."""
        return self.lookup(
            pricing.with_caps(ruled_prices), CAMPAIGN_ID, *LIMITS, *variant_cols
        )

    def lookup(self, prices: DataFrame, *columns: str) -> DataFrame:
        """Build a lookup table for `match` with `columns` from any stage of the price list."""
        return broadcast_if_small(
            prices.select(*MATCH, *RUN_KEY, "pid", *columns).distinct()
        )

    def match(self, lookup: DataFrame, offers: DataFrame | None = None) -> DataFrame:
        """Join each competitor offer to the `lookup` rows that apply at its location.

        Area memberships grow with the market, so they are the streamed side of a shuffle hash
        join. Offers are the build side because their count per task is bounded. That bound does
        not hold when a location is skewed, in which case Spark chooses the join strategy.
        """
        offers = self.competitors() if offers is None else offers
        if not is_skewed(offers.sparkSession, *self._sizes(self.days)):
            offers = offers.hint("shuffle_hash")
        return offers.join(self.memberships(), "place").join(lookup, list(MATCH))

    def candidates(self, matches: DataFrame) -> DataFrame:
        """Return the matches that the rules allow as targets, with the bonus each requires."""
        eligible = matches.filter(pricing.is_reachable() & pricing.is_allowed_rank())
        return pricing.with_needed_bonus(eligible.drop("area", "highest_rank"))

    def targets(self, matches: DataFrame, *variant_cols: str) -> DataFrame:
        """Select the target offer per tariff, location and consumption, and add `nc` and `ib`."""
        group_key = [*LISTING, *variant_cols, "consumption"]
        selected = pricing.choose_targets(
            self.candidates(matches), group_key, self.policy
        )
        return pricing.rebalance(pricing.with_bonus_split(selected))

    def bands(self, day: date | None = None) -> DataFrame:
        """Return the result rows of all ready runs, optionally limited to one day."""
        days = self.days if day is None else [day]
        terms = self.terms.filter(col("date_calculated").isin(list(days)))
        return to_bands(
            self.targets(self.match(terms, self._competing(self._by_place(days))))
        )

    def _snapshots_for(self, days: Sequence[date]) -> dict[tuple, dict]:
        """Map the key of each snapshot used on the given days to one of the runs that read it."""
        runs = (run for run in self.run_list if run["date_calculated"] in days)
        return {
            (run["snapshot_date"], run["feed"]): run
            for run in runs
            if run["snapshot_date"]
        }

    def _runs_per_offer(self, days: Sequence[date]) -> float:
        """Return the average number of runs that read each offer on the given days."""
        total_reads = sum(
            run["offers"] or 0
            for run in self.run_list
            if run["date_calculated"] in days
        )
        offer_count = sum(
            run["offers"] or 0 for run in self._snapshots_for(days).values()
        )
        return total_reads / offer_count if offer_count else 1

    @cached_property
    def _places_with(self) -> dict[tuple, dict[int, int]]:
        """Histogram per day and snapshot, mapping price rows per offer to a count of locations.

        Each area contributes its maximum row count across consumption levels. This does not scan
        the market data.
        """
        day_snapshot_key = ("date_calculated", *SNAPSHOT_KEY)
        prices_per_area = (
            self.price_list()
            .drop("own_price", "gross_margin")
            .distinct()
            .groupBy(*day_snapshot_key, "area", "consumption")
            .count()
            .groupBy(*day_snapshot_key, "area")
            .agg(F.max("count").alias("prices"))
        )
        by_place = (
            self.memberships()
            .join(prices_per_area, "area")
            .groupBy(*day_snapshot_key, "place")
        )
        counts = (
            by_place.agg(F.sum("prices").alias("prices"))
            .groupBy(*day_snapshot_key, "prices")
            .count()
        )
        histograms = defaultdict(dict)
        for *key, price_count, place_count in counts.collect():
            histograms[tuple(key)][price_count] = place_count
        return histograms

    def _fan_out(
        self, days: Sequence[date], variants: int, offer_count: int, max_group_size: int
    ) -> float:
        """Estimate the join fan-out per offer, allowing at least one row per run and variant.

        The bound holds for any `offer_count` offers from the given days, provided no location has
        more than `max_group_size` of them.
        """
        max_matches = sum(
            max_join_pairs(
                self._places_with[day, *snapshot],
                min(offer_count, run["offers"]),
                min(max_group_size, run["most_at_a_place"]),
            )
            for day in days
            for snapshot, run in self._snapshots_for([day]).items()
        )
        return variants * max(
            self._runs_per_offer(days), max_matches / max(1, offer_count)
        )

    def _sizes(self, days: Sequence[date]) -> list[int]:
        """Return the offer count for the given days and an upper bound on offers per location."""
        snapshot_runs = self._snapshots_for(days).values()
        return [sum(run[name] for run in snapshot_runs) for name in _SIZE_COLUMNS]

    def _by_place(self, days: Sequence[date], variants: int = 1) -> DataFrame:
        offers = _with_place_key(self.snapshot_rows_for(days))
        sizes = self._sizes(days)
        return _repartition_offers(
            offers, sizes, partial(self._fan_out, days, variants)
        )

    def _competing(self, partitioned_offers: DataFrame, *extra_cols: str) -> DataFrame:
        competitors = first_per_rank(partitioned_offers, _RANKING).filter(
            ~is_own_offer(self.own_provider)
        )
        return competitors.select(*_RANKING, "offer_rank", "price_sum_net", *extra_cols)

    @cached_property
    def _planned_runs(self) -> DataFrame:
        runs = self.config.runs_on(self.days)
        runs = runs.filter(~key_in(runs, RUN_KEY, self.skip))
        sizes = self.census.groupBy(*SNAPSHOT_KEY).agg(
            *(F.sum(name).alias(name) for name in _SIZE_COLUMNS)
        )
        costs = latest_internal_cost(runs, self.config.internal_costs)
        status = (
            when(col("snapshot_date").isNull(), NO_SNAPSHOT)
            .when(col("_costed").isNull(), NO_INTERNAL_COST)
            .otherwise(READY)
        )
        return (
            with_snapshot(runs, sizes)
            .join(sizes, list(SNAPSHOT_KEY), "left")
            .join(costs.withColumn("_costed", lit(True)), list(RUN_KEY), "left")
            .withColumn("status", status)
            .drop("_costed")
        )


def _with_place_key(rows: DataFrame) -> DataFrame:
    return rows.withColumn("place", place()).drop(*LOCATION_KEY)


def _repartition_offers(
    offers: DataFrame, sizes: Sequence[int], fan_out: FanOut
) -> DataFrame:
    """Repartition offers based on their counts and join fan-out, handling skewed locations.

    Skew mostly comes from duplicates, for example when many offers have no location, so skewed
    groups are deduplicated separately. Locations are split across partitions only if the skew
    remains after that.
    """
    colocated = try_colocate_with_counts(offers, ["place"], *sizes, fan_out(*sizes))
    if colocated is not None:
        return colocated
    skewed, non_skewed = split_skewed_groups(offers, ["place"])
    combined = non_skewed.unionByName(stage(first_per_rank(skewed, _RANKING)))
    return colocate_or_spread(combined, ["place"], _POSITION, fan_out)
