"""Build the rows of a campaign's price sheets."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, explode, lit

from bonusgrid.functions.dates import format_german_date
from bonusgrid.functions.german_text import outside_cp1252
from bonusgrid.functions.names import SHEET_CODES
from bonusgrid.operators.relational import keep_latest, filter_allowed_values
from bonusgrid.schemas import CAMPAIGN_ID, LOCATION_KEY

SHEET = (CAMPAIGN_ID, "date_calculated", "sheet")

# Columns whose file header uses a space instead of an underscore.
SPACED_HEADERS = ("Stufe_ab", "Stufe_bis", "Arbeitspreis_HT")


def sheet_columns(sales_organisation: str) -> dict[str, Column]:
    """Return the price sheet columns, named and ordered as the downstream system expects."""
    null_string = lit(None).cast("string")
    return {
        "PLZ": col("zip"),
        "ORT": col("city"),
        "Sparte": col("commodity"),
        "RECHNUNGSBZEICHNUNG": col("tariff_name"),
        "INTERNE_PRODUKTNUMMER": col("pid"),
        "PREIS_GUELTIG_AB": col("price_valid_from"),
        "Stufe_ab": col("consumption_from"),
        "Stufe_bis": col("consumption_until"),
        "Arbeitspreis_HT": col("kwhrate"),
        "ARBEITSPREIS_NT_NETTO": null_string,
        "Grundpreis": col("basicrate"),
        "Jahresbonus": col("nc"),
        "FREIMENGE_EINMALIG": null_string,
        "VERTRIEBSGESELLSCHAFT": lit(sales_organisation),
        "SOFORTBONUS": col("ib"),
        "AGB": col("tac_id"),
    }


def file_header(column: str) -> str:
    return column.replace("_", " ") if column in SPACED_HEADERS else column


def published_results(
    results: DataFrame, campaign_ids: Iterable[int] | None = None
) -> DataFrame:
    """Return each campaign's rows for its latest run date.

    Calculations that last ran before that date are excluded.
    """
    return keep_latest(
        filter_allowed_values(results, **{CAMPAIGN_ID: campaign_ids}),
        [CAMPAIGN_ID],
        "date_calculated",
    )


def with_tariff(results: DataFrame, tariffs: DataFrame) -> DataFrame:
    """Join results to tariffs on `pid` only, ignoring validity periods and consumption bands."""
    return results.join(tariffs.drop("consumption_from", "consumption_until"), "pid")


def sheets_for_commodity(commodity: Column) -> Column:
    """Return an array of the sheet names that are substrings of `commodity`."""
    return F.filter(lit(list(SHEET_CODES)), lambda sheet: commodity.contains(sheet))


def explode_by_sheet(tariffs: DataFrame) -> DataFrame:
    """Explode tariffs to one row per matching `sheet`. A row may match both sheets or neither."""
    return tariffs.withColumn("sheet", explode(sheets_for_commodity(col("commodity"))))


def sheet_rows(
    results: DataFrame, tariffs: DataFrame, sales_organisation: str, *key_columns: str
) -> DataFrame:
    """Join results to tariffs and select `key_columns` followed by the price sheet columns."""
    formatted_tariffs = tariffs.withColumn(
        "price_valid_from", format_german_date(col("available_bonus_from"))
    )
    columns = (
        expr.alias(name) for name, expr in sheet_columns(sales_organisation).items()
    )
    return with_tariff(results, formatted_tariffs).select(*key_columns, *columns)


def list_sheets(
    results: DataFrame, tariffs: DataFrame, sales_organisation: str
) -> DataFrame:
    """List the non-empty sheets, flagging those that cannot be encoded in cp1252 as `unfit`.

    Results are pre-aggregated to one row per campaign, run date and pid before the tariff join.
    """
    has_unencodable_location = bool_or(outside_cp1252(*LOCATION_KEY)).alias("odd_place")
    campaign_pids = results.groupBy(CAMPAIGN_ID, "date_calculated", "pid").agg(
        has_unencodable_location
    )
    text_columns = (
        "commodity",
        "tariff_name",
        "pid",
        "tac_id",
        lit(sales_organisation),
    )
    has_unencodable_text = bool_or(
        col("odd_place") | outside_cp1252(*text_columns)
    ).alias("unfit")
    return (
        with_tariff(campaign_pids, explode_by_sheet(tariffs))
        .groupBy(*SHEET)
        .agg(has_unencodable_text)
    )
