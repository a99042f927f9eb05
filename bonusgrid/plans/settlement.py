"""Record the bonuses in effect on each sign-up's date and the campaign that pays them."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bitwise_not, coalesce, col, count, lit, struct

from bonusgrid.operators.bands import band_contains, is_nonempty_band
from bonusgrid.operators.pricing import total_bonus
from bonusgrid.operators.rankings import build_series_calendar
from bonusgrid.operators.relational import join_null_safe
from bonusgrid.schemas import CALCULATION_ID, CAMPAIGN_ID, MONEY, LOCATION_KEY
from bonusgrid.sources.store import StoredTable
from bonusgrid.sources.tables import read_results, read_signups
from bonusgrid.sources.workspace import new_scratch_path


def get_effective_bands(results: DataFrame) -> DataFrame:
    """Return the distinct bands, each effective until its campaign's next run (`next_date`)."""
    calendar = build_series_calendar(results, CAMPAIGN_ID, "date_calculated")
    effective_bands = (
        results.filter(is_nonempty_band())
        .distinct()
        .join(calendar, [CAMPAIGN_ID, "date_calculated"])
    )
    return effective_bands.drop("day_no", "previous_date")


def settle_signups(signups: DataFrame, bands: DataFrame) -> DataFrame:
    """Return each sign-up with its match count and the band selected from `get_effective_bands`.

    The latest band is selected, with ties broken by highest bonus. With no match, bonuses are 0.
    """
    signup_date = col("signup_date")
    is_effective = (col("date_calculated") <= signup_date) & ~(
        signup_date >= col("next_date")
    ).eqNullSafe(True)
    joined = join_null_safe(
        signups,
        bands,
        ["pid", *LOCATION_KEY],
        "left",
        is_effective & band_contains("consumption"),
    )
    # Structs compare field by field. Bitwise NOT reverses the order, so max picks the smallest ID.
    priority = struct(
        "date_calculated",
        total_bonus(),
        "ib",
        *map(bitwise_not, (CAMPAIGN_ID, CALCULATION_ID)),
        *(CAMPAIGN_ID, CALCULATION_ID, "nc"),
    )
    signup_cols = ("signup_id", "signup_date", "pid")
    best_matches = joined.groupBy(*signup_cols).agg(
        count(CAMPAIGN_ID).alias("matches"), F.max(priority).alias("band")
    )
    return best_matches.select(
        *signup_cols,
        "matches",
        *(f"band.{name}" for name in (CAMPAIGN_ID, CALCULATION_ID, "date_calculated")),
        *(
            coalesce(f"band.{bonus_col}", lit(0)).cast(MONEY).alias(bonus_col)
            for bonus_col in ("nc", "ib")
        ),
    )


def upsert_signups(
    signups: DataFrame, results: DataFrame, ledger_dir: str
) -> DataFrame:
    """Upsert the settled sign-ups into the ledger and return the updated ledger."""
    entries = settle_signups(signups, get_effective_bands(results))
    ledger = StoredTable(signups.sparkSession, ledger_dir, ["signup_date"])
    if ledger.partitions():
        existing_entries = ledger.read(
            signups.select("signup_date").distinct().collect()
        )
        entries = entries.unionByName(
            existing_entries.join(signups, "signup_id", "left_anti")
        )
    ledger.replace(entries)
    return ledger.read()


def signup_bonus_settlement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the ledger of bonuses owed for each sign-up, with the campaign that pays them."""
    signups = read_signups(spark, data_dir)
    results = read_results(spark, data_dir)
    return upsert_signups(signups, results, new_scratch_path(spark, "settlement"))
