"""Define the portal's CSV layout and parse its records into typed offers.

Column positions are resolved from the header once per file. Each record is then split, validated
and cast using column expressions, whether it came from an archive or a standalone file.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_contains,
    array_position,
    coalesce,
    col,
    get,
    lit,
    transform,
    when,
)
from pyspark.sql.types import DataType, DecimalType

from bonusgrid.functions import german_text, names
from bonusgrid.functions.dates import format_compact_date, parse_german_date
from bonusgrid.functions.money import cents_to_euro
from bonusgrid.schemas import BIGINT, MONEY, OFFERS_SCHEMA, RATE, TEXT


class FeedField(NamedTuple):
    """A feed column definition. Integer fields are required; all others are nullable."""

    header: str
    column: str
    kind: DataType


# The portal's header name templates. `{basis}` is `brutto` or `netto`, and `{rate}` is the peak
# rate label in electricity files.
FIELDS = (
    FeedField("Verbrauchsstufe in kWh", "consumption", BIGINT),
    FeedField("Postleitzahl", "zip", TEXT),
    FeedField("Ort", "city", TEXT),
    FeedField("Anzahl Haushalte", "households", BIGINT),
    FeedField("Platz", "offer_rank", BIGINT),
    FeedField("Anbietername", "provider", TEXT),
    FeedField("Tarifname", "tariff_name", TEXT),
    FeedField("Gesamtkosten ({basis}) in EUR pro Jahr", "price_sum_net", MONEY),
    FeedField("Grundpreis ({basis}) in EUR pro Jahr", "basic_rate", MONEY),
    FeedField("Verbrauchspreis ({basis}) in EUR pro Jahr", "kwh_sum", MONEY),
    FeedField("Neukundenbonus in EUR ({basis})", "nc_bonus", MONEY),
    FeedField("Sofortbonus in EUR ({basis})", "i_bonus", MONEY),
    FeedField("{rate} in ct/kWh ({basis})", "kwh_rate", DecimalType(12, 4)),
    FeedField("Exportdatum", "export_date", TEXT),
)
GROSS, NET = "brutto", "netto"
GROSS_MARKER = "Gesamtkosten (brutto) in EUR pro Jahr"
PEAK_RATE = "Arbeitspreis HT"
PLAIN_RATE = "Arbeitspreis"
PEAK_RATE_FILES = "Strom_"


def with_layout(files: DataFrame, header_col: str, file_name_col: str) -> DataFrame:
    """Parse a header line into `header_names`, `price_basis`, `needed_names` and `positions`.

    `positions` holds the 1-based index of the first occurrence of each of `FIELDS`, or 0 if missing.
    """

    def get_required_headers(basis: str) -> Column:
        peak_headers, plain_headers = (
            lit([field.header.format(basis=basis, rate=rate) for field in FIELDS])
            for rate in (PEAK_RATE, PLAIN_RATE)
        )
        return when(
            col(file_name_col).contains(PEAK_RATE_FILES), peak_headers
        ).otherwise(plain_headers)

    header_names = german_text.field_values(coalesce(header_col, lit("")))
    is_gross = array_contains("header_names", GROSS_MARKER)
    positions = transform(
        "needed_names", lambda name: array_position("header_names", name)
    )
    return (
        files.withColumn("header_names", header_names)
        .withColumn("price_basis", when(is_gross, GROSS).otherwise(NET))
        .withColumn(
            "needed_names",
            when(is_gross, get_required_headers(GROSS)).otherwise(
                get_required_headers(NET)
            ),
        )
        .withColumn("positions", positions.cast("array<int>"))
    )


def parse_records(records: DataFrame, record_col: str) -> DataFrame:
    """Parse each record into typed columns and add error details for invalid records.

    `reason` is `no_header`, `missing_column`, `bad_number` or null. `bad_column` is the first
    missing or invalid field, and `bad_value` is the raw text of a number that failed to parse.
    """

    def get_raw_value(index: Column | int) -> Column:
        return get("_fields", get("positions", index) - 1)

    def parse_field(field: FeedField) -> Column:
        text = col(_text(field))
        if field.kind == TEXT:
            return when(text != "", text)
        return german_text.parse_number(text, field.kind)

    def is_invalid(field: FeedField) -> Column:
        expects_value = lit(True) if field.kind == BIGINT else col(_text(field)) != ""
        return col(field.column).isNull() & expects_value

    numeric_fields = [
        (index, field) for index, field in enumerate(FIELDS) if field.kind != TEXT
    ]
    error_index_cols = {
        "_missing": array_position("positions", 0).cast("int") - 1,
        "_bad": coalesce(
            *(when(is_invalid(field), index) for index, field in numeric_fields)
        ),
    }
    missing_idx = col("_missing")
    invalid_idx = col("_bad")
    column_names = lit([field.column for field in FIELDS])
    error_cols = {
        "reason": when(missing_idx.isNull(), "no_header")
        .when(missing_idx >= 0, "missing_column")
        .when(invalid_idx.isNotNull(), "bad_number"),
        "bad_column": get(
            column_names, when(missing_idx < 0, invalid_idx).otherwise(missing_idx)
        ),
        "bad_value": when(
            (missing_idx < 0) & (get_raw_value(invalid_idx) != ""),
            get_raw_value(invalid_idx),
        ),
    }
    return (
        records.withColumn("_fields", german_text.field_values(col(record_col)))
        .withColumns(
            {_text(field): get_raw_value(index) for index, field in enumerate(FIELDS)}
        )
        .withColumns({field.column: parse_field(field) for field in FIELDS})
        .withColumns(error_index_cols)
        .withColumns(error_cols)
        .drop("positions", "_fields", *error_index_cols, *map(_text, FIELDS))
    )


def with_feed_attributes(df: DataFrame) -> DataFrame:
    """Add `commodity`, `target_group` and `prices_net`, derived from the feed name."""
    feed = col("feed")
    return df.withColumns(
        {
            "commodity": names.listed_commodity(feed),
            "target_group": names.target_group(feed),
            "prices_net": names.prices_net(feed),
        }
    )


def normalize_date(text: Column) -> Column:
    """Reformat the portal's export date as `yyyyMMdd`, or return null if it is malformed."""
    return format_compact_date(parse_german_date(text))


def unit_price(cents: Column) -> Column:
    """Convert the portal's price per kWh from cents to euros."""
    return cents_to_euro(cents).cast(RATE)


def as_offers(parsed: DataFrame, *lineage_cols: str) -> DataFrame:
    """Convert parsed records to the snapshot schema and units. Gross prices stay gross."""
    converted_cols = {
        "export_date": normalize_date(col("export_date")),
        "kwh_rate": unit_price(col("kwh_rate")),
    }
    return (
        with_feed_attributes(parsed)
        .withColumns(converted_cols)
        .select(*OFFERS_SCHEMA.names, *lineage_cols)
    )


def _text(field: FeedField) -> str:
    return f"{field.column}_text"
