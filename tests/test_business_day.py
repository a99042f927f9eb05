import json
import zipfile
from collections import Counter
from datetime import date

import pytest

from bonusgrid import cli
from bonusgrid.plans.business_day import BusinessDay, daily_bonus_run
from bonusgrid.plans.calculation.job import ResultStore
from bonusgrid.plans.calculation.job_sql import REPLACED_RESULTS, calculation_stages
from bonusgrid.plans.export.job_sql import CAMPAIGN_EXPORT
from bonusgrid.schemas import TABLE_SCHEMAS
from bonusgrid.sources.files import Journal
from bonusgrid.sources.tables import read_table
from tests import plain_ingest
from tests.builders import HEADER, make_archive_row, record, stored_rows, write_tables
from tests.comparison import assert_matches_sql, collect_row_counts, run_sql

DAY = date(2024, 1, 16)
BUNDLE = "KampagnenID_7/Bonustabellen_20240116.zip"


@pytest.fixture
def tables(tmp_path) -> str:
    """Write one valid and one synthetic corrupt archive, and two calculations (one fails)."""
    valid_archive = make_archive_row(
        record(rank=2, price="680"), file_name="Strom_Privat.zip"
    )
    return write_tables(
        tmp_path / "tables",
        feed_archives=[valid_archive, dict(zip_bytes=b"not a zip")],
        bonus_calculation_1=[{}, dict(feed="Gas_Privat")],
        bonus_results=[{}],
    )


@pytest.fixture
def command(spark, capsys):
    def run(command_line: str) -> tuple[int, dict]:
        return cli.main(command_line.split()), json.loads(capsys.readouterr().out)

    return run


def test_daily_run_matches_reference_ingest_calculation_and_export(
    spark, data_dir, tmp_path
):
    rows = {name: stored_rows(data_dir, name) for name in TABLE_SCHEMAS}
    offers = plain_ingest.snapshot_offers(rows["feed_archives"])
    rows["market_snapshots"] += [
        offer for offer in offers if offer["snapshot_date"] == DAY
    ]
    calculation_sql = f"WITH {calculation_stages([DAY])} {REPLACED_RESULTS}"
    ingested_dir = write_tables(tmp_path / "ingested", **rows)
    rows["bonus_results"] = run_sql(ingested_dir, calculation_sql).to_pylist()
    expected_dir = write_tables(
        tmp_path / "calculated", **rows | {"market_snapshots": []}
    )
    assert assert_matches_sql(
        daily_bonus_run(spark, data_dir), expected_dir, CAMPAIGN_EXPORT
    )


def test_daily_run_recovers_from_interruption_at_every_stage(
    spark, tables, tmp_path, stopped_at
):
    work_dir = f"{tmp_path}/work"
    for stage in ("_ingest", "_calculate", "_bill", "_export"):
        with stopped_at(BusinessDay, stage, after=True):
            daily_bonus_run(spark, tables, DAY, work_dir)
    sheets = daily_bonus_run(spark, tables, DAY, work_dir)
    bonuses = collect_row_counts(
        sheets, "date_calculated", "Jahresbonus", "SOFORTBONUS"
    )
    assert bonuses == Counter([(DAY, 25, 20)])
    assert collect_row_counts(
        ResultStore(spark, work_dir).ledger(), "amount"
    ) == Counter([(1,)])
    assert len(Journal(spark, f"{work_dir}/snapshots/commits").entries()) == 2
    failures = [
        entry.get("failed")
        for entry in Journal(spark, f"{work_dir}/progress/{DAY}").entries()
    ]
    assert failures == [{"unreadable": 1}, {"2": "no_snapshot"}, None, []]
    assert zipfile.ZipFile(f"{work_dir}/exports/{BUNDLE}").testzip() is None


def test_report_command_writes_named_report(spark, tables, tmp_path, command):
    command(
        f"report analytics.places.pricing_zones --tables {tables} --output {tmp_path}/zones"
    )
    assert collect_row_counts(
        spark.read.parquet(f"{tmp_path}/zones"), "zone_zip"
    ) == Counter([("01067",)])


def test_zero_byte_archive_is_quarantined_by_every_command(tables, tmp_path, command):
    for day in (DAY, "2024-01-01"):
        (tmp_path / f"landing/{day}").mkdir(parents=True)
        (tmp_path / f"landing/{day}/Strom_Privat.zip").touch()
    dir_args = f"--landing {tmp_path}/landing --work {tmp_path}"
    assert command(f"ingest {dir_args} --days {DAY} 2024-01-20")[1]["failed"] == {
        "unreadable": 1
    }
    assert command(f"ingest {dir_args} --days 2023-01-01 2023-01-02")[1]["failed"] == {}
    assert command(f"watch {dir_args}")[1]["quarantined"] == {"unreadable": 2}
    _, stages = command(f"day --work {tmp_path} --tables {tables} --date {DAY}")
    assert stages["ingest"]["failed"] == {"unreadable": 1}


def test_calculation_uses_ingested_csv_with_campaign_override(
    spark, tables, tmp_path, command
):
    (tmp_path / "csv").mkdir()
    (tmp_path / "csv/a.csv").write_text(
        f"{HEADER}\n{record(rank=2, price='680')}", "cp1252"
    )
    common_args = f"--work {tmp_path} --date {DAY}"
    assert (
        command(f"ingest-csv {common_args} --folder {tmp_path}/csv --feed Strom_Heiz")[
            0
        ]
        == 0
    )
    request_args = (
        "--calculations 1 --campaign 8 --use-feed Strom_Heiz --department web"
    )
    assert command(f"calculate {common_args} --tables {tables} {request_args}")[0] == 0
    store = ResultStore(spark, str(tmp_path))
    assert collect_row_counts(
        store.results.read(), "bonuscampaign_id", "nc"
    ) == Counter([(8, 25)])
    assert collect_row_counts(store.ledger(), "department_responsible") == Counter(
        [("web",)]
    )
