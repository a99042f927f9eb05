"""Calculation configuration tables and per-run lookups.

A run is one calculation on one `date_calculated`. Every lookup takes a DataFrame of runs, so a
single query plan handles any number of calculations and dates.
"""

from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass, replace
from datetime import date
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    asc_nulls_last,
    bool_or,
    coalesce,
    col,
    desc,
    explode,
    lit,
    when,
)

from bonusgrid.functions.names import priced_commodity
from bonusgrid.operators.bands import join_next_band
from bonusgrid.operators.relational import keep_first, filter_allowed_values, valid_on
from bonusgrid.schemas import (
    BIGINT,
    CALCULATION_ID,
    CAMPAIGN_ID,
    RUN_KEY,
    TEXT,
    struct_of,
)
from bonusgrid.sources.tables import create_local_df, read_table

AVAILABILITY = ("available_bonus_from", "available_bonus_until")


class RunRequest(NamedTuple):
    """A request to run a calculation. Omitted fields default to the calculation's stored values."""

    calculation_id: int
    campaign_id: int | None = None
    feed: str | None = None
    department: str | None = None


@dataclass(frozen=True)
class Configuration:
    """All input tables for a calculation except the market data."""

    calculations: DataFrame
    rules: DataFrame
    tariffs: DataFrame
    internal_costs: DataFrame
    commissions: DataFrame
    assignments: DataFrame
    definitions: DataFrame

    @classmethod
    def load(cls, reader: Callable[[str], DataFrame]) -> "Configuration":
        """Load the configuration using `reader`, a function that reads a table by name."""
        return cls(
            calculations=reader("bonus_calculation_1"),
            rules=reader("bonus_calculation_2_market"),
            tariffs=reader("tariffs_available"),
            internal_costs=reader("cost_model_internal"),
            commissions=reader("cost_model_provision"),
            assignments=reader("area_assignment"),
            definitions=reader("area_definition"),
        )

    @classmethod
    def from_folder(cls, spark: SparkSession, data_dir: str) -> "Configuration":
        return cls.load(partial(read_table, spark, data_dir))

    def limited_to(self, calculation_ids: Iterable[int] | None) -> "Configuration":
        """Return a copy filtered to `calculation_ids`. None keeps all calculations."""
        return replace(
            self,
            calculations=filter_allowed_values(
                self.calculations, **{CALCULATION_ID: calculation_ids}
            ),
        )

    def as_requested(self, requests: Sequence[RunRequest]) -> "Configuration":
        """Return a copy limited to the requested calculations, with their overrides applied.

        Expects one request per calculation. The stored tables are not modified.
        """
        schema = struct_of(
            **{CALCULATION_ID: BIGINT}, _campaign=BIGINT, _feed=TEXT, _suffix=TEXT
        )
        rows = (dict(zip(schema.names, request, strict=True)) for request in requests)
        requests_df = create_local_df(self.calculations.sparkSession, rows, schema)
        override_cols = {CAMPAIGN_ID: "_campaign", "feed": "_feed", "suffix": "_suffix"}
        overrides = {
            name: coalesce(override, name) for name, override in override_cols.items()
        }
        selected = self.calculations.join(requests_df, CALCULATION_ID).withColumns(
            overrides
        )
        return replace(self, calculations=selected.drop(*override_cols.values()))

    def runs_on(self, days: Sequence[date]) -> DataFrame:
        """Return one row per calculation and date, with the commodity being priced."""
        commodity = priced_commodity(col("feed")).alias("commodity")
        run_date = explode(lit(list(days))).alias("date_calculated")
        return self.calculations.select("*", commodity, run_date)


def is_available_on(day: Column) -> Column:
    """Check whether a tariff or an area definition is available on `day`."""
    return valid_on(day, *AVAILABILITY)


def valid_tariffs(runs: DataFrame, tariffs: DataFrame) -> DataFrame:
    """Join each run to the tariffs available for its product and commodity on the run date."""
    products = tariffs.withColumnRenamed("tariff_name", "product_ext_name")
    run_tariffs = runs.join(products, ["product_ext_name", "commodity"])
    return run_tariffs.filter(is_available_on(_day())).drop(*AVAILABILITY)


def in_open_collections(df: DataFrame, definitions: DataFrame) -> DataFrame:
    """Keep rows whose `area_collection` is available for their `commodity` on the run date."""
    periods = definitions.withColumnsRenamed(
        {"area_collection": "_area", "commodity": "_commodity"}
    )
    conditions = [
        col("area_collection") == col("_area"),
        col("commodity") == col("_commodity"),
    ]
    return df.join(periods, [*conditions, is_available_on(_day())], "left_semi")


def open_areas(assignments: DataFrame, definitions: DataFrame, day: date) -> DataFrame:
    """Return each assignment once per commodity for which its collection is available on `day`."""
    available = definitions.filter(
        is_available_on(lit(day)) & col("commodity").isNotNull()
    )
    collections = available.select("area_collection", "commodity").distinct()
    return assignments.join(collections, "area_collection")


def valid_internal_costs(runs: DataFrame, costs: DataFrame) -> DataFrame:
    """Return the rows of each run's internal cost model that are valid on the run date."""
    model_col = "costmodelinternal_name"
    is_valid = valid_on(
        _day(),
        "costmodelinternal_bonus_validfrom",
        "costmodelinternal_bonus_validuntil",
    )
    return (
        runs.select(*RUN_KEY, model_col)
        .join(costs, model_col)
        .filter(is_valid)
        .drop(model_col)
    )


def latest_internal_cost(runs: DataFrame, costs: DataFrame) -> DataFrame:
    """Return the latest valid internal cost for each run, breaking ties by lowest cost."""
    cost_cols = ["costmodelinternal_oneoff", "costmodelinternal_pa"]
    order_by = [
        desc("costmodelinternal_bonus_validfrom"),
        *map(asc_nulls_last, cost_cols),
    ]
    return keep_first(valid_internal_costs(runs, costs), RUN_KEY, order_by).select(
        *RUN_KEY, *cost_cols
    )


def valid_commissions(runs: DataFrame, commissions: DataFrame) -> DataFrame:
    """Return the bands of each run's commission model that are valid on the run date."""
    model_col = "costmodelprovision_name"
    validity_cols = (
        "costmodelprovision_bonus_validfrom",
        "costmodelprovision_bonus_validuntil",
    )
    bands = runs.select(*RUN_KEY, model_col).join(commissions, model_col)
    return bands.filter(valid_on(_day(), *validity_cols)).drop(
        model_col, *validity_cols
    )


def with_commission(
    df: DataFrame, runs: DataFrame, commissions: DataFrame
) -> DataFrame:
    """Add the commission band for each row's run and consumption, or nulls above the last band."""
    return join_next_band(
        df, valid_commissions(runs, commissions), RUN_KEY, "commission"
    )


def rule_styles(rules: DataFrame) -> DataFrame:
    """Flag each calculation as `by_area_type` if any of its rules has an area type."""
    has_area_type = bool_or(col("area_type").isNotNull())
    return rules.groupBy(CALCULATION_ID).agg(has_area_type.alias("by_area_type"))


def with_rule(df: DataFrame, rules: DataFrame) -> DataFrame:
    """Add the rule for each row's calculation and consumption, or nulls if none matches.

    In `by_area_type` calculations, a rule without an area type only matches locations without one.
    """
    scoped = df.join(rule_styles(rules), CALCULATION_ID, "left").withColumn(
        "_scope", when(col("by_area_type"), col("area_type"))
    )
    bands = rules.withColumnRenamed("area_type", "_scope")
    return join_next_band(scoped, bands, [CALCULATION_ID, "_scope"], "rule").drop(
        "_scope"
    )


def _day() -> Column:
    return col("date_calculated")
