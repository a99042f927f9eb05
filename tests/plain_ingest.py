"""Row-by-row reference implementation of the archive ingest, using the standard library."""

import csv
import io
import re
import zipfile
from datetime import datetime
from decimal import ROUND_HALF_UP, Decimal
from zoneinfo import ZoneInfo

from tests.builders import HEADER

COLUMNS = (
    "consumption zip city households offer_rank provider tariff_name price_sum_net basic_rate "
    "kwh_sum nc_bonus i_bonus kwh_rate export_date"
).split()


class ArchiveError(Exception):
    """Raised when an archive fails validation; the message is the rejection reason."""


def read_raw_members(content: bytes) -> dict[str, list[list[str]] | None]:
    """Map each CSV member to its records, or to None if it is not valid cp1252."""
    try:
        archive = zipfile.ZipFile(io.BytesIO(content))
    except zipfile.BadZipFile as error:
        raise ArchiveError("unreadable") from error
    members = {}
    for name in sorted(archive.namelist()):
        if re.fullmatch(r"[^/]*\.csv", name):
            try:
                text = io.StringIO(archive.read(name).decode("cp1252"), newline="")
                members[name] = [
                    fields for fields in csv.reader(text, delimiter=";") if fields
                ]
            except UnicodeDecodeError:
                members[name] = None
    return members


def column_positions(name: str, header: list[str]) -> list[int]:
    required_header = HEADER
    if "Gesamtkosten (brutto) in EUR pro Jahr" in header:
        required_header = required_header.replace("netto", "brutto")
    if "Strom_" in name:
        required_header = required_header.replace("Arbeitspreis", "Arbeitspreis HT")
    if not set(required_header.split(";")) <= set(header):
        raise ArchiveError("missing_column")
    return [header.index(column) for column in required_header.split(";")]


def parse_offer(fields: list[str], positions: list[int]) -> dict:
    raw_values = [fields[index] if index < len(fields) else "" for index in positions]
    offer = {
        column: text or None for column, text in zip(COLUMNS, raw_values, strict=True)
    }
    for column in ("consumption", "households", "offer_rank"):
        if (
            not re.fullmatch("-?[0-9]+", offer[column] or "")
            or abs(int(offer[column])) >= 2**63
        ):
            raise ArchiveError("bad_number")
        offer[column] = int(offer[column])
    for column in COLUMNS[7:13]:
        if offer[column] is not None:
            offer[column] = _parse_amount(offer[column], in_cents=column == "kwh_rate")
    try:
        offer["export_date"] = datetime.strptime(raw_values[13], "%d.%m.%Y").strftime(
            "%Y%m%d"
        )
    except ValueError:
        offer["export_date"] = None
    return offer


def validate_archives(archives: list[dict]) -> list[dict]:
    """Return each archive with its feed, snapshot date, `status` and, if valid, its `offers`."""
    results, latest = [], {}
    for archive in sorted(
        archives, key=lambda row: (row["received_at"], row["archive_id"])
    ):
        day = archive["received_at"].astimezone(ZoneInfo("Europe/Berlin")).date()
        result = archive | {"feed": archive["file_name"][:-4], "snapshot_date": day}
        try:
            result |= _parse_archive(archive["zip_bytes"]) | {"status": "superseded"}
            latest[day, result["feed"], result["lot_id"]] = result
        except ArchiveError as error:
            result |= {"status": str(error), "csv_members": None, "data_rows": None}
        results.append(result)
    for result in latest.values():
        result["status"] = "accepted"
    return results


def snapshot_offers(archives: list[dict]) -> list[dict]:
    unique_offers = {}
    for archive in sorted(
        validate_archives(archives), key=lambda row: row["archive_id"]
    ):
        feed = archive["feed"]
        group = next(
            (name for name in ("Gewerbe", "Privat", "Heiz") if name in feed), None
        )
        metadata = {
            "snapshot_date": archive["snapshot_date"],
            "feed": feed,
            "commodity": "Strom" if "Strom" in feed else "Gas",
            "target_group": group,
            "prices_net": group and group == "Gewerbe",
        }
        for offer in archive["offers"] if archive["status"] == "accepted" else []:
            rank_key = (
                offer[name] for name in ("consumption", "zip", "city", "offer_rank")
            )
            unique_offers.setdefault(
                (archive["snapshot_date"], feed, *rank_key), offer | metadata
            )
    return list(unique_offers.values())


def _parse_archive(content: bytes) -> dict:
    members = read_raw_members(content)
    if not members:
        raise ArchiveError("no_csv")
    if None in members.values():
        raise ArchiveError("bad_encoding")
    layouts = {
        name: column_positions(name, rows[0] if rows else [])
        for name, rows in members.items()
    }
    offers = [
        parse_offer(row, layouts[name])
        for name, rows in members.items()
        for row in rows[1:]
    ]
    return {"offers": offers, "csv_members": len(members), "data_rows": len(offers)}


def _parse_amount(text: str, in_cents: bool) -> Decimal:
    if not re.fullmatch("-?[0-9]+(,[0-9]+)?", text):
        raise ArchiveError("bad_number")
    value = Decimal(text.replace(",", ".")) / (100 if in_cents else 1)
    value = value.quantize(Decimal("1e-6" if in_cents else "0.01"), ROUND_HALF_UP)
    if len(value.as_tuple().digits) > 12:
        raise ArchiveError("bad_number")
    return value
