"""Parse metadata from archive and feed names, and build output file names."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    date_format,
    format_string,
    left,
    length,
    lit,
    when,
)

from bonusgrid.functions.dates import format_compact_date

# Customer groups that can appear in a feed name, in order of precedence, mapped to whether the
# portal quotes their prices net of tax.
TARGET_GROUPS = {"Gewerbe": True, "Privat": False, "Heiz": False}

# File name code for each of a campaign's price sheets.
SHEET_CODES = {"Strom": "EPS", "Gas": "EPE"}

# Name templates that downstream consumers of the export depend on.
SHEET_NAME = "%s_%s_%s_öko_online_%s.csv"
BUNDLE_FOLDER = "KampagnenID_%d"
BUNDLE_NAME = "Bonustabellen_%s.zip"


def feed_from_archive_name(file_name: Column) -> Column:
    """Derive the feed name by stripping the archive's four-character extension."""
    return left(file_name, length(file_name) - 4)


def listed_commodity(feed: Column) -> Column:
    """Return the commodity for listing offers: `Strom` if the feed name contains it, else `Gas`."""
    return when(feed.contains("Strom"), "Strom").otherwise("Gas")


def priced_commodity(feed: Column) -> Column:
    """Return the commodity for pricing: `Strom` if the feed name starts with it, else `Gas`."""
    return when(feed.startswith("Strom"), "Strom").otherwise("Gas")


def target_group(feed: Column) -> Column:
    """Return the customer group in a feed name, or null if none matches."""
    return coalesce(*(when(feed.contains(group), group) for group in TARGET_GROUPS))


def prices_net(feed: Column) -> Column:
    """Return whether a feed should quote net prices, or null if its customer group is unknown."""
    return coalesce(
        *(when(feed.contains(group), net) for group, net in TARGET_GROUPS.items())
    )


def snapshot_name(day: Column, feed: Column) -> Column:
    """Build a snapshot name, such as `20240116_Strom_Privat`."""
    return concat(format_compact_date(day), lit("_"), feed)


def sheet_name(sheet: Column, day: Column, prefix: str) -> Column:
    """Build the file name of a price sheet calculated on `day`."""
    code = coalesce(*(when(sheet == name, code) for name, code in SHEET_CODES.items()))
    year = date_format(day, "yyyy")
    date_stamp = date_format(day, "ddMMyyyy")
    return format_string(SHEET_NAME, lit(prefix), code, year, date_stamp)


def bundle_path(campaign: Column, day: Column) -> Column:
    """Build a campaign's archive path, relative to the export folder."""
    return format_string(
        f"{BUNDLE_FOLDER}/{BUNDLE_NAME}", campaign, format_compact_date(day)
    )
