"""Builders for small test tables and archives. All names, prices and addresses are synthetic."""

import io
import zipfile
from collections.abc import Iterable, Mapping
from datetime import UTC, date, datetime
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from bonusgrid.schemas import TABLE_SCHEMAS

TODAY = date(2024, 1, 15)
YESTERDAY = date(2024, 1, 14)
YEAR_START = date(2024, 1, 1)
YEAR_END = date(2024, 12, 31)

HEADER = (
    "Verbrauchsstufe in kWh;Postleitzahl;Ort;Anzahl Haushalte;Platz;Anbietername;Tarifname;"
    "Gesamtkosten (netto) in EUR pro Jahr;Grundpreis (netto) in EUR pro Jahr;"
    "Verbrauchspreis (netto) in EUR pro Jahr;Neukundenbonus in EUR (netto);"
    "Sofortbonus in EUR (netto);Arbeitspreis in ct/kWh (netto);Exportdatum"
)

_DEFAULT_LOCATION = {"zip": "01067", "city": "Müden"}
_DEFAULT_AVAILABILITY = {
    "available_bonus_from": YEAR_START,
    "available_bonus_until": YEAR_END,
}

# The default row for each table. Together they form a complete, runnable calculation.
DEFAULTS = {
    "market_snapshots": dict(
        _DEFAULT_LOCATION,
        snapshot_date=TODAY,
        feed="Strom_Privat",
        commodity="Strom",
        consumption=2000,
        households=100,
        offer_rank=2,
        provider="A",
        price_sum_net=550,
    ),
    "feed_archives": dict(
        file_name="Gas_Privat.zip",
        lot_id=1,
        received_at=datetime(2024, 1, 16, 8, tzinfo=UTC),
    ),
    "feed_lines": dict(src_file="a.csv", feed="Gas_Privat", snapshot_date=TODAY),
    "bonus_results": dict(
        _DEFAULT_LOCATION,
        pid="P1",
        consumption_from=1000,
        consumption_until=9999,
        nc=60,
        ib=40,
        bonuscampaign_id=7,
        bonuscalculation1_id=1,
        date_calculated=TODAY,
    ),
    "area_assignment": dict(
        _DEFAULT_LOCATION, area_collection="north", area_type="home"
    ),
    "area_definition": dict(
        _DEFAULT_AVAILABILITY, area_collection="north", commodity="Strom"
    ),
    "tariffs_available": dict(
        _DEFAULT_AVAILABILITY,
        pid="P1",
        tariff_name="Basis",
        commodity="Strom",
        area_collection="north",
        tac_id="AGB-1",
        basicrate=100,
        basicrate_margin=20,
        kwhrate="0.25",
        kwhrate_margin="0.02",
        consumption_from=1000,
        consumption_until=9999,
    ),
    "bonus_calculation_1": dict(
        product_ext_name="Basis",
        costmodelinternal_name="office",
        costmodelprovision_name="portal",
        bonuscampaign_id=7,
        feed="Strom_Privat",
        suffix="sales",
    ),
    "bonus_calculation_2_market": dict(
        bonuscalculation1_id=1,
        consumption_from=1500,
        consumption_until=5000,
        abssteps=5,
        max_bonus_sum_percentage="0.25",
        max_bonus_sum_abs=200,
        max_bonus_nc_percentage="0.15",
        max_bonus_nc_abs=62,
        min_bonus_ib_abs=20,
        max_bonus_ib_abs=100,
        highest_rank=2,
        lowest_rank=5,
        maxamortisation=2,
    ),
    "cost_model_internal": dict(
        costmodelinternal_name="office",
        costmodelinternal_oneoff=10,
        costmodelinternal_pa=5,
        costmodelinternal_bonus_validfrom=YEAR_START,
        costmodelinternal_bonus_validuntil=YEAR_END,
    ),
    "cost_model_provision": dict(
        costmodelprovision_name="portal",
        consumption_from=0,
        consumption_until=3000,
        costmodelprovision_oneoff=30,
        costmodelprovision_pa=5,
        costmodelprovision_bonus_validfrom=YEAR_START,
        costmodelprovision_bonus_validuntil=YEAR_END,
    ),
    "signups": dict(
        _DEFAULT_LOCATION,
        signup_date=TODAY,
        pid="P1",
        consumption=2000,
        feed="Strom_Privat",
    ),
    "app_users": dict(suffix="sales", email_canonical="sales@example.org"),
}

_AUTO_INCREMENT_COLUMNS = {
    "market_snapshots": "offer_id",
    "feed_archives": "archive_id",
    "feed_lines": "line_no",
    "bonus_calculation_1": "bonuscalculation1_id",
    "signups": "signup_id",
    "app_users": "user_id",
}
_EMPTY_BY_DEFAULT = ("feed_archives", "feed_lines", "bonus_results")


def make_arrow_table(name: str, rows: Iterable[Mapping]) -> pa.Table:
    """Build an Arrow table from per-row overrides of the defaults. Ids auto-increment from 1."""
    schema = to_arrow_schema(TABLE_SCHEMAS[name])
    decimal_cols = [field.name for field in schema if pa.types.is_decimal(field.type)]
    merged_rows = [
        {_AUTO_INCREMENT_COLUMNS.get(name): row_id, **DEFAULTS[name], **row}
        for row_id, row in enumerate(rows, 1)
    ]
    for row in merged_rows:
        row.update(
            {
                key: Decimal(str(row[key]))
                for key in decimal_cols
                if row.get(key) is not None
            }
        )
    return pa.Table.from_pylist(merged_rows, schema)


def make_df(spark: SparkSession, name: str, *rows: Mapping) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(name, rows), TABLE_SCHEMAS[name])


def write_tables(folder: Path, **tables: Iterable[Mapping]) -> str:
    """Write all tables to `folder` as Parquet. Omitted ones get their default row or stay empty."""
    folder.mkdir(exist_ok=True)
    for name in TABLE_SCHEMAS:
        rows = tables.get(name, [] if name in _EMPTY_BY_DEFAULT else [{}])
        pq.write_table(make_arrow_table(name, rows), folder / f"{name}.parquet")
    return str(folder)


def stored_rows(data_dir: str, name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def record(
    rank: int | str = 1, provider: str = "A", price: str = "742,50", town: str = "Müden"
) -> str:
    """Build one CSV record matching the columns in `HEADER`."""
    return f"2500;01067;{town};5400;{rank};{provider};Grün;{price};120;712,5;60;30;28,5;16.01.2024"


def make_zip(members: Mapping[str, str | bytes]) -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for name, content in members.items():
            archive.writestr(
                name, content.encode("cp1252") if isinstance(content, str) else content
            )
    return buffer.getvalue()


def make_archive_row(*records: str, **overrides) -> dict:
    """Build a `feed_archives` row whose ZIP contains one CSV member with the given records."""
    return {
        "zip_bytes": make_zip({"a.csv": "\n".join([HEADER, *records])}),
        **overrides,
    }
