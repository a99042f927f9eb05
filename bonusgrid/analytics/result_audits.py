"""Data quality checks and run-to-run diffs for stored bonus results."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    explode,
    greatest,
    least,
    lit,
    size,
    struct,
    when,
)

from bonusgrid.functions.money import at_least_zero
from bonusgrid.operators.bands import (
    BOUNDS,
    FROM,
    UNTIL,
    is_nonempty_band,
    merge_contiguous_bands,
    cross_party_overlaps,
)
from bonusgrid.operators.groups import colocate_with_strategy
from bonusgrid.operators.pricing import total_bonus
from bonusgrid.operators.rankings import build_series_calendar, align_with_previous_day
from bonusgrid.operators.relational import keep_latest
from bonusgrid.plans.export.sheets import published_results, sheets_for_commodity
from bonusgrid.schemas import (
    CALCULATION_ID,
    CAMPAIGN_ID,
    MONEY_SUM,
    LOCATION_KEY,
    RESULTS_SCHEMA,
)
from bonusgrid.sources.tables import read_results, read_tariffs

LISTING_KEY = (CALCULATION_ID, "date_calculated", "pid", *LOCATION_KEY)


def find_invalid_bands(results: DataFrame) -> DataFrame:
    """Find gaps and duplicate, overlapping or inverted bands per run, tariff and location."""
    start, end = (when(is_nonempty_band(), col(bound)) for bound in BOUNDS)
    prior_end = col("covered_to")
    prior_overlap_end = col("doubled_to")
    overlap_end = col("shared_to")
    colocated, strategy = colocate_with_strategy(results, LISTING_KEY, BOUNDS)
    # Sweep the bands in start order to find each band's overlap with earlier ones. To avoid double
    # counting, include only the part that extends past all previous overlaps.
    band_coverage = (
        colocated.groupBy(*LISTING_KEY, *BOUNDS)
        .count()
        .transform(strategy.with_earlier_maxima, BOUNDS, covered_to=end)
        .withColumn("shared_to", when(start <= prior_end, least(end, prior_end)))
        .transform(strategy.with_earlier_maxima, BOUNDS, doubled_to=overlap_end)
    )
    violations = {
        "repeated_bands": F.sum("count") - count("*"),
        "inverted_bands": count_if(~is_nonempty_band()),
        "overlap_kwh": F.sum(
            at_least_zero(overlap_end - greatest(start - 1, prior_overlap_end))
        ),
        "gap_kwh": F.sum(when(start > prior_end, start - prior_end - 1).otherwise(0)),
    }
    return (
        band_coverage.groupBy(*LISTING_KEY)
        .agg(
            F.sum("count").alias("bands"),
            *(expr.alias(name) for name, expr in violations.items()),
        )
        .filter(greatest(*violations) > 0)
    )


def compact_bands(results: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent bands that have equal bonuses."""
    keys = [name for name in RESULTS_SCHEMA.names if name not in (FROM, UNTIL)]
    return merge_contiguous_bands(results, keys).select(
        *RESULTS_SCHEMA.names, "source_rows"
    )


def find_changed_bands(results: DataFrame) -> DataFrame:
    """Return the bands each run added, removed or changed since its calculation's previous run."""
    fields = {"until": UNTIL, "nc": "nc", "ib": "ib"}
    band_values = struct(*(col(column).alias(name) for name, column in fields.items()))
    old = col("old")
    new = col("new")
    is_new = col("is_new")
    change_kind = (
        when(old.isNull(), "added").when(new.isNull(), "removed").otherwise("changed")
    )
    diff_cols = (
        col(side)[name].alias(f"{side}_{name}")
        for name in fields
        for side in ("old", "new")
    )
    runs = build_series_calendar(results, CALCULATION_ID, "date_calculated")
    return (
        align_with_previous_day(results, runs, CALCULATION_ID, "date_calculated")
        .groupBy(*LISTING_KEY, FROM, "previous_date")
        .agg(
            F.max(when(~is_new, band_values)).alias("old"),
            F.max(when(is_new, band_values)).alias("new"),
        )
        .filter(~old.eqNullSafe(new))
        .select(
            *LISTING_KEY,
            FROM,
            "previous_date",
            change_kind.alias("change_kind"),
            *diff_cols,
        )
    )


def reconcile_exports(results: DataFrame, tariffs: DataFrame) -> DataFrame:
    """Count result rows by export outcome for the latest run per campaign and calculation."""

    def sum_if(condition: Column, value: Column | int = 1) -> Column:
        return F.sum(when(condition, value).otherwise(0))

    line_count = col("lines")
    aggregations = {
        "unknown_pid_rows": sum_if(line_count.isNull()),
        "no_sheet_rows": sum_if(line_count == 0),
        "exported_rows": sum_if(line_count > 0),
        "sheet_rows": sum_if(line_count > 0, line_count),
    }
    lines_per_pid = tariffs.groupBy("pid").agg(
        F.sum(size(sheets_for_commodity(col("commodity")))).alias("lines")
    )
    is_stale = col("last_run") < col("campaign_date")
    return (
        keep_latest(results, [CAMPAIGN_ID, CALCULATION_ID], "date_calculated")
        .join(lines_per_pid, "pid", "left")
        .groupBy(CAMPAIGN_ID, CALCULATION_ID, col("date_calculated").alias("last_run"))
        .agg(
            count("*").alias("result_rows"),
            *(expr.alias(name) for name, expr in aggregations.items()),
        )
        .withColumn(
            "campaign_date", F.max("last_run").over(Window.partitionBy(CAMPAIGN_ID))
        )
        .select(
            CAMPAIGN_ID,
            CALCULATION_ID,
            "last_run",
            "campaign_date",
            "result_rows",
            when(is_stale, col("result_rows")).otherwise(0).alias("stale_rows"),
            *(
                when(is_stale, 0).otherwise(col(name)).alias(name)
                for name in aggregations
            ),
        )
    )


def find_conflicting_bonuses(results: DataFrame) -> DataFrame:
    """Find calculations publishing different bonuses for the same tariff, location and consumption.

    To avoid a row-level self-join, rows are pre-aggregated per calculation and band. Only
    overlapping bands of different calculations are joined, and pairs with equal bonuses are
    subtracted from the pair count.
    """
    listing_key = ("pid", *LOCATION_KEY)
    band_key = (CALCULATION_ID, FROM, UNTIL)
    bonus_components = struct("nc", "ib")
    total = total_bonus()
    # Aggregate each row in two grouping sets: by band, and by band and bonus values.
    band_stats = (
        published_results(results)
        .distinct()
        .withColumn("equal_to", explode(array(lit(None), bonus_components)))
        .groupBy(*listing_key, "equal_to", *band_key)
        .agg(
            count("*").alias("rows"),
            F.min(total).alias("low"),
            F.max(total).alias("high"),
        )
    )
    is_band_total = col("equal_to").isNull()
    pair_count = col("a.rows") * col("b.rows")
    spread = greatest(col("a.high") - col("b.low"), col("b.high") - col("a.low"))
    id_cols = (f"a.{CALCULATION_ID}", f"b.{CALCULATION_ID}")
    pair_key = ("calculation_a", "calculation_b")
    return (
        cross_party_overlaps(band_stats, [*listing_key, "equal_to"], CALCULATION_ID)
        .withColumns(
            {"calculation_a": least(*id_cols), "calculation_b": greatest(*id_cols)}
        )
        .groupBy(*listing_key, *pair_key, "overlap_from", "overlap_until")
        .agg(
            F.sum(when(is_band_total, pair_count).otherwise(-pair_count)).alias(
                "pairs"
            ),
            F.max(spread).alias("spread"),
        )
        .filter("pairs > 0")
        .groupBy(*listing_key, *pair_key)
        .agg(
            F.sum("pairs").alias("conflicts"),
            F.min("overlap_from").alias("first_kwh"),
            F.max("overlap_until").alias("last_kwh"),
            F.max("spread").cast(MONEY_SUM).alias("max_difference"),
        )
    )


def result_band_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit the stored bands for duplicates, overlaps, gaps and inverted bounds."""
    return find_invalid_bands(read_results(spark, data_dir))


def bonus_band_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the bonuses into as few bands as possible to reduce price sheet size."""
    return compact_bands(read_results(spark, data_dir))


def bonus_run_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report band changes between consecutive runs of each calculation."""
    return find_changed_bands(read_results(spark, data_dir))


def export_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the result rows that an export would silently drop or duplicate."""
    tariffs = read_tariffs(spark, data_dir)
    return reconcile_exports(read_results(spark, data_dir), tariffs)


def campaign_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report pairs of calculations whose currently published bonuses conflict."""
    return find_conflicting_bonuses(read_results(spark, data_dir))
