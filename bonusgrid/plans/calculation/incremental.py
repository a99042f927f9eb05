"""Incrementally update the current bonuses table, recalculating only changed locations."""

from collections.abc import Sequence
from dataclasses import replace
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    bit_xor,
    col,
    count,
    expr,
    lit,
    when,
    xxhash64,
)

from bonusgrid.operators.placement import broadcast_if_small
from bonusgrid.operators.pricing import MarginPolicy
from bonusgrid.operators.rankings import first_per_rank, is_own_offer, place
from bonusgrid.operators.relational import count_difference, join_null_safe, union_all
from bonusgrid.plans.calculation.configuration import Configuration
from bonusgrid.plans.calculation.engine import READY, Calculation, to_bands
from bonusgrid.schemas import CALCULATION_ID, LOCATION_KEY, RANKING_KEY, SNAPSHOT_KEY
from bonusgrid.settings import OWN_PROVIDER, RUN_DATE
from bonusgrid.sources.store import StoredTable, UpsertTable
from bonusgrid.sources.tables import read_market
from bonusgrid.sources.workspace import new_scratch_path, stage

BONUS = (
    CALCULATION_ID,
    "pid",
    *LOCATION_KEY,
    "consumption_from",
    "consumption_until",
    "nc",
    "ib",
)


def place_digests(offers: DataFrame, own_provider: str) -> DataFrame:
    """Compute a `digest` of the competitor offers per feed and location.

    Expects one snapshot per feed. Rankings are aggregated map-side. Individual offers are shuffled
    only for rankings that may contain duplicate ranks, which are resolved by load order.
    """
    rank_bit = expr("shiftleft(1L, int(offer_rank & 63))")
    may_have_duplicates = (bit_count(bit_or(rank_bit)) < count("*")).alias("may_repeat")
    offer_hash = xxhash64("consumption", "offer_rank", "price_sum_net")
    digest = bit_xor(when(~is_own_offer(own_provider), offer_hash)).alias("digest")
    rankings = stage(offers.groupBy(*RANKING_KEY).agg(digest, may_have_duplicates))
    keys_to_dedupe = broadcast_if_small(
        rankings.filter("may_repeat").select(*RANKING_KEY)
    )
    deduplicated = first_per_rank(
        join_null_safe(offers, keys_to_dedupe, RANKING_KEY, "left_semi")
    )
    ranking_digests = union_all(
        [
            rankings.filter("NOT may_repeat"),
            deduplicated.groupBy(*RANKING_KEY).agg(digest),
        ]
    )
    return ranking_digests.groupBy("feed", place()).agg(
        bit_xor("digest").alias("digest")
    )


def changed_places(
    calculation: Calculation,
    previous_day: date,
    digests: Sequence[DataFrame],
    stored_bonuses: DataFrame,
) -> DataFrame:
    """Return the calculations and locations whose inputs have changed since `previous_day`.

    A location has changed if its old and new `digests` differ, or if the terms of any of its areas
    do. Comparing terms detects every tariff, area or cost that became valid or expired. The old
    terms are recomputed for the current consumption levels to avoid reading the old market data.
    Calculations that currently fail are excluded. If a calculation failed on `previous_day`, its
    `stored_bonuses` are stale, so all their locations count as changed.
    """
    runs = calculation.runs
    ready_runs = runs.filter(col("status") == READY).select(CALCULATION_ID, "feed")
    current_stats = calculation.census.join(runs, list(SNAPSHOT_KEY), "left_semi")
    backdated_stats = current_stats.join(digests[0], "feed", "left_semi").withColumn(
        "snapshot_date", lit(previous_day)
    )
    previous_calc = replace(
        calculation, days=[previous_day], known_census=stage(backdated_stats)
    )
    terms = (
        calc.terms.drop("date_calculated", "snapshot_date")
        for calc in (previous_calc, calculation)
    )
    changed_areas = count_difference(*terms).select(CALCULATION_ID, "area").distinct()
    up_to_date_ids = [
        calculation_id for _, calculation_id in previous_calc.ready_runs()
    ]
    stale_places = stored_bonuses.filter(
        ~col(CALCULATION_ID).isin(up_to_date_ids)
    ).select(CALCULATION_ID, place())
    change_sources = (
        count_difference(*digests).join(ready_runs, "feed"),
        calculation.memberships()
        .join(changed_areas, "area")
        .join(ready_runs, CALCULATION_ID),
        stale_places.join(ready_runs, CALCULATION_ID),
    )
    return (
        union_all(change_sources).select(CALCULATION_ID, "feed", "place.*").distinct()
    )


class CurrentBonuses:
    """A table of the current bonuses, with the change set of each update.

    Updates track changes in the market data and the configuration's validity dates. Start a new
    table after editing configuration rows in place.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        own_provider: str = OWN_PROVIDER,
        policy: MarginPolicy = MarginPolicy.SPEND_MARGIN,
    ):
        self._options = {"own_provider": own_provider, "policy": policy}
        self._bonuses = UpsertTable(
            spark, f"{folder}/bonuses", [*LOCATION_KEY, CALCULATION_ID]
        )
        self._changes = StoredTable(spark, f"{folder}/changes", ["date_calculated"])
        self._digests = StoredTable(spark, f"{folder}/digests", ["date_calculated"])

    def read(self) -> DataFrame:
        return self._bonuses.read()

    def start(self, market: DataFrame, config: Configuration, day: date) -> None:
        """Initialize the table with a full calculation."""
        calculation = Calculation(market, config, [day], **self._options)
        self._store_digests(calculation, day)
        self._bonuses.upsert(day.toordinal(), calculation.bands().select(*BONUS))

    def update(self, market: DataFrame, config: Configuration, day: date) -> DataFrame:
        """Incrementally update the table to `day` and return that day's change set."""
        previous_day = date.fromordinal(self._bonuses.last_update())
        if previous_day < day:
            calculation = Calculation(market, config, [day], **self._options)
            self._store_digests(calculation, day)
            digests = [
                self._digests.read([(d,)]).drop("date_calculated")
                for d in (previous_day, day)
            ]
            changed_keys = broadcast_if_small(
                changed_places(calculation, previous_day, digests, self.read())
            )
            new_bonuses = stage(_recalculate(calculation, changed_keys))
            old_bonuses = join_null_safe(
                self.read(), changed_keys, [CALCULATION_ID, *LOCATION_KEY], "left_semi"
            )
            changes = count_difference(old_bonuses, new_bonuses).withColumn(
                "date_calculated", lit(day)
            )
            self._changes.replace(changes, clear=[(day,)], rebalance=False)
            self._bonuses.upsert(day.toordinal(), new_bonuses, touched=changed_keys)
        return self._changes.read([(day,)]).drop("date_calculated")

    def _store_digests(self, calculation: Calculation, day: date) -> None:
        digests = place_digests(calculation.snapshot_rows, calculation.own_provider)
        dated_digests = digests.withColumn("date_calculated", lit(day))
        self._digests.replace(dated_digests, clear=[(day,)], rebalance=False)


def bonus_incremental_update(
    spark: SparkSession, data_dir: str, day: date = RUN_DATE
) -> DataFrame:
    """Return the bands added or removed by an incremental update from the previous day."""
    market = read_market(spark, data_dir)
    config = Configuration.from_folder(spark, data_dir)
    bonuses = CurrentBonuses(spark, new_scratch_path(spark, "current-bonuses"))
    bonuses.start(market, config, day - timedelta(days=1))
    return bonuses.update(market, config, day)


def _recalculate(calculation: Calculation, changed_keys: DataFrame) -> DataFrame:
    offers = stage(
        join_null_safe(
            calculation.snapshot_rows,
            changed_keys,
            ["feed", *LOCATION_KEY],
            "left_semi",
        )
    )
    matches = calculation.match(calculation.terms, calculation.competitors(rows=offers))
    bands = to_bands(calculation.targets(matches)).select(*BONUS)
    return join_null_safe(
        bands, changed_keys, [CALCULATION_ID, *LOCATION_KEY], "left_semi"
    )
