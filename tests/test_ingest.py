"""Ingestion tests using synthetic archives, some of which are intentionally corrupted."""

import csv
import io
import os
import zipfile
from collections import Counter
from contextlib import suppress
from datetime import UTC, date, datetime
from decimal import Decimal
from unittest.mock import patch

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from bonusgrid.analytics.price_history import find_changed_offers
from bonusgrid.plans.ingest import deliveries, steps
from bonusgrid.plans.ingest.folders import CsvFolder, ingest_folders
from bonusgrid.plans.ingest.lines import ingest_lines
from bonusgrid.plans.ingest.snapshots import (
    CurrentRankings,
    compact_history,
    snapshot_table,
)
from bonusgrid.schemas import OFFERS_SCHEMA, SNAPSHOT_KEY
from bonusgrid.sources.store import StoredTable
from bonusgrid.tasks.unzip import MAX_BUFFERED_BYTES, read_archive_blocks
from tests import plain_ingest
from tests.builders import (
    HEADER,
    TODAY,
    YESTERDAY,
    make_archive_row,
    make_df,
    record,
    stored_rows,
    make_zip,
)
from tests.comparison import collect_row_counts, to_row_counts


def readable_members(data_dir: str) -> list[tuple[int, str, list[list[str]]]]:
    readable = []
    for archive in stored_rows(data_dir, "feed_archives"):
        with suppress(plain_ingest.ArchiveError):
            members = plain_ingest.read_raw_members(archive["zip_bytes"])
            readable += [
                (archive["archive_id"], name, rows)
                for name, rows in members.items()
                if rows
            ]
    return readable


def test_snapshots_match_reference_ingest(spark, data_dir):
    expected = plain_ingest.snapshot_offers(stored_rows(data_dir, "feed_archives"))
    snapshots = deliveries.market_ingest(spark, data_dir)
    assert snapshots.dtypes == [
        (field.name, field.dataType.simpleString()) for field in OFFERS_SCHEMA
    ]
    assert collect_row_counts(snapshots) == to_row_counts(expected, OFFERS_SCHEMA.names)


def test_validation_results_match_reference_ingest(spark, data_dir):
    validation_df = deliveries.archive_validation(spark, data_dir)
    expected = plain_ingest.validate_archives(stored_rows(data_dir, "feed_archives"))
    assert collect_row_counts(validation_df) == to_row_counts(
        expected, validation_df.columns
    )


def test_raw_records_match_csv_module(spark, data_dir):
    expected = Counter(
        (archive_id, name, record_no, tuple(fields))
        for archive_id, name, rows in readable_members(data_dir)
        for record_no, fields in enumerate(rows, 1)
    )
    assert (
        collect_row_counts(deliveries.archive_raw_records(spark, data_dir)) == expected
    )
    assert expected == Counter(
        (
            *record_key,
            tuple(next(csv.reader(io.StringIO(text, newline=""), delimiter=";"))),
        )
        for *record_key, text in collect_row_counts(
            steps.archive_lines(spark, data_dir)
        ).elements()
    )


def test_delivered_offers_are_union_of_archives_and_feed_lines(spark, awkward_dir):
    expected = []
    for _, name, (header, *rows) in readable_members(awkward_dir):
        for fields in rows:
            with suppress(plain_ingest.ArchiveError):
                expected += [
                    plain_ingest.parse_offer(
                        fields, plain_ingest.column_positions(name, header)
                    )
                ]
    columns = plain_ingest.COLUMNS
    line_offers = collect_row_counts(steps.typed_offers(spark, awkward_dir), *columns)
    all_offers = collect_row_counts(
        steps.all_delivered_offers(spark, awkward_dir), *columns
    )
    assert all_offers == line_offers + to_row_counts(expected, columns)


@settings(max_examples=300, deadline=None, database=None, derandomize=True)
@given(
    st.lists(st.sampled_from(["ä", '"', ";", "\n", "\r\n"]), max_size=30),
    st.integers(1, 9),
)
def test_records_are_independent_of_block_boundaries(tokens, block_bytes):
    text = "".join(tokens)
    blocks = list(read_archive_blocks(make_zip({"a.csv": text}), block_bytes))
    numbered_records = [
        pair
        for block in blocks
        for pair in enumerate(block.records, block.first_record_no)
    ]
    actual = [
        (n, next(csv.reader(io.StringIO(line, newline=""), delimiter=";")))
        for n, line in numbered_records
    ]
    expected = filter(None, csv.reader(io.StringIO(text, newline=""), delimiter=";"))
    assert actual == list(enumerate(expected, 1))


@pytest.mark.parametrize(("held_bytes", "inflations"), [(0, 4), (4, 3), (8, 2)])
def test_only_members_beyond_buffer_limit_are_decompressed_twice(
    held_bytes, inflations
):
    content = make_zip({"a.csv": "a\nb\n", "b.csv": "c\nd\n"})
    with patch.object(zipfile, "ZipExtFile", wraps=zipfile.ZipExtFile) as open_spy:
        blocks = list(read_archive_blocks(content, held_bytes=held_bytes))
    assert sorted(block.records for block in blocks) == [("a", "b"), ("c", "d")]
    assert open_spy.call_count == inflations


@pytest.mark.parametrize("held_bytes", [0, MAX_BUFFERED_BYTES])
def test_archive_corruption_never_raises_or_alters_records(held_bytes):
    valid_zip = make_zip({"a.csv": f"{HEADER}\n{record()}"})
    for offset in range(len(valid_zip)):
        for bit_mask in (0x01, 0x04, 0xFF):
            corrupted_zip = bytearray(valid_zip)
            corrupted_zip[offset] ^= bit_mask
            (block,) = read_archive_blocks(bytes(corrupted_zip), held_bytes=held_bytes)
            assert block.fault or block.records == (HEADER, record())


@pytest.mark.parametrize(
    ("folder", "day"), [("new", date(2024, 3, 2)), ("2024-02-01", date(2024, 2, 1))]
)
def test_snapshot_date_is_inferred_from_folder_name_or_mtime(
    spark, tmp_path, folder, day
):
    archive = tmp_path / "landing" / folder / "Gas_Gewerbe.zip"
    archive.parent.mkdir(parents=True)
    archive.write_bytes(make_archive_row(record())["zip_bytes"])
    os.utime(archive, (0, datetime(2024, 3, 1, 23, 30, tzinfo=UTC).timestamp()))
    deliveries.ingest_landing(spark, f"{tmp_path}/landing", f"{tmp_path}/snapshots")
    stored_df = snapshot_table(spark, f"{tmp_path}/snapshots").read()
    assert collect_row_counts(
        stored_df, *SNAPSHOT_KEY, "export_date", "zip", "price_sum_net", "kwh_rate"
    ) == Counter(
        [(day, "Gas_Gewerbe", "20240116", "01067", Decimal("742.5"), Decimal("0.285"))]
    )


def test_corrected_line_is_removed_from_quarantine(spark, tmp_path):
    quarantine = StoredTable(spark, f"{tmp_path}/quarantine", SNAPSHOT_KEY)

    def ingest_and_count(*texts: str) -> int:
        lines = make_df(
            spark, "feed_lines", *({"line_text": text} for text in (HEADER, *texts))
        )
        return ingest_lines(
            lines, f"{tmp_path}/snapshots", f"{tmp_path}/quarantine"
        ).count()

    assert ingest_and_count(record(1), record('"zwei"')) == 1
    assert collect_row_counts(
        quarantine.read(), "line_no", "bad_column", "bad_value"
    ) == Counter([(3, "offer_rank", "zwei")])
    assert ingest_and_count(record(1), record(2)) == 2
    assert quarantine.read().isEmpty()


def test_compaction_is_idempotent(spark, tmp_path):
    market = make_df(
        spark, "market_snapshots", {}, {"provider": "B"}, {"zip": None}, {"zip": None}
    )
    snapshots = snapshot_table(spark, str(tmp_path))
    compact_history(market, snapshots)
    compact_history(snapshots.read(), snapshots)
    assert collect_row_counts(snapshots.read(), "offer_id") == Counter([(1,), (3,)])


def test_rankings_merge_is_order_independent_and_idempotent(spark, tmp_path):
    old_rows = [{"offer_rank": 1}, {"offer_rank": 2}, {"city": None}]
    older_df = make_df(
        spark,
        "market_snapshots",
        *(row | {"snapshot_date": YESTERDAY} for row in old_rows),
    )
    newer_df = make_df(spark, "market_snapshots", {"offer_rank": 1, "offer_id": 9})
    expected = Counter([(9, TODAY, YESTERDAY), (3, YESTERDAY, YESTERDAY)])
    for name, merge_order in {
        "forward": (older_df, newer_df, newer_df),
        "backward": (newer_df, older_df),
    }.items():
        rankings = CurrentRankings(spark, f"{tmp_path}/{name}")
        for snapshot in merge_order:
            rankings.merge(snapshot)
        assert (
            collect_row_counts(
                rankings.read(), "offer_id", "snapshot_date", "first_seen"
            )
            == expected
        )


def test_header_only_feed_lines_clear_snapshot(spark, tmp_path):
    for texts in ([HEADER, record()], [HEADER]):
        lines = make_df(spark, "feed_lines", *(dict(line_text=text) for text in texts))
        ingest_lines(lines, f"{tmp_path}/snapshots", f"{tmp_path}/quarantine")
        assert (
            snapshot_table(spark, f"{tmp_path}/snapshots").read().count()
            == len(texts) - 1
        )


def test_folder_ingest_handles_all_header_variants_and_malformed_files(spark, tmp_path):
    peak_header = HEADER.replace("Arbeitspreis", "Arbeitspreis HT")
    reordered_lines = [
        ";".join(line.split(";")[::-1]) for line in (HEADER, record(1, "first"))
    ]
    files = {
        "a.csv": "\r\n".join(reordered_lines),
        "b.csv": f"{HEADER.replace('netto', 'brutto')}\n{record(1)}\n\n{record('x')}\n{record(2)}",
        "Strom_c.csv": f"{peak_header}\n" + record(3, '"two\nlines"'),
        "Strom_d.csv": f"{peak_header.replace('netto', 'brutto')}\n{record(4)}",
        "Strom_wrong.csv": f"{HEADER}\n{record(5)}\n{record(6)}",
        "empty.csv": "",
        "notes.txt": "no offers",
    }
    folder = tmp_path / "in box"
    folder.mkdir()
    for name, text in files.items():
        (folder / name).write_bytes(text.encode("cp1252"))
    (folder / "binary.csv").write_bytes(b"\x81")
    output_paths = (f"{tmp_path}/snapshots", f"{tmp_path}/quarantine")
    report = ingest_folders(
        spark, [CsvFolder(str(folder), "Gas_Privat", TODAY)], *output_paths
    )
    snapshots = snapshot_table(spark, output_paths[0])
    assert collect_row_counts(
        snapshots.read(), "offer_rank", "provider", "line_no"
    ) == Counter([(1, "first", 2), (2, "A", 4), (3, "two\nlines", 2), (4, "A", 2)])
    assert collect_row_counts(
        report.rejected, "src_file", "line_no", "reason"
    ) == Counter(
        [
            ("b.csv", 3, "bad_number"),
            ("Strom_wrong.csv", None, "missing_column"),
            ("empty.csv", None, "no_header"),
            ("binary.csv", None, "bad_encoding"),
        ]
    )
    (tmp_path / "none").mkdir()
    report = ingest_folders(
        spark, [CsvFolder(f"{tmp_path}/none", "Gas_Privat", TODAY)], *output_paths
    )
    assert snapshots.read().isEmpty() and report.rejected.isEmpty()
