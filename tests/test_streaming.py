"""Batch boundaries, arrival order and restarts must not affect a stream's final output."""

from collections import Counter
from datetime import UTC, datetime

import pytest

from bonusgrid.plans.calculation.configuration import Configuration
from bonusgrid.plans.calculation.job_sql import BONUS_CALCULATION
from bonusgrid.schemas import OFFERS_SCHEMA, TABLE_SCHEMAS
from bonusgrid.sources.files import Journal
from bonusgrid.sources.tables import read_table
from bonusgrid.streaming import monitors, monitors_sql
from bonusgrid.streaming.base import replay, replay_table, read_parquet_stream
from bonusgrid.streaming.bonuses import StreamingBonuses
from bonusgrid.streaming.ingest import StreamingIngest, stream_market_ingest
from bonusgrid.streaming.spend import CampaignSpend
from bonusgrid.streaming.spend_sql import STREAM_CAMPAIGN_SPEND
from tests import plain_ingest
from tests.builders import (
    TODAY,
    YESTERDAY,
    make_archive_row,
    make_df,
    record,
    stored_rows,
    write_tables,
)
from tests.comparison import assert_matches_sql, collect_row_counts, to_row_counts

JOBS = {
    monitors.MarketLeaders: ("market_snapshots", monitors_sql.STREAM_MARKET_LEADERS),
    monitors.OwnRankAlerts: ("market_snapshots", monitors_sql.STREAM_OWN_RANK_ALERTS),
    monitors.RollingPrices: ("market_snapshots", monitors_sql.STREAM_ROLLING_PRICES),
    monitors.BillingUsage: ("bonus_results", monitors_sql.STREAM_BILLING_USAGE),
    StreamingBonuses: ("market_snapshots", BONUS_CALCULATION),
    CampaignSpend: ("signups", STREAM_CAMPAIGN_SPEND),
}


@pytest.fixture
def arrive(spark, tmp_path):
    """Return a helper that appends rows to the stream source and runs a job until they are processed."""

    def append_and_process(job, table_name: str, *rows: dict):
        make_df(spark, table_name, *rows).coalesce(1).write.mode("append").parquet(
            f"{tmp_path}/in"
        )
        return job.catch_up(
            read_parquet_stream(spark, f"{tmp_path}/in", TABLE_SCHEMAS[table_name], 1)
        )

    return append_and_process


@pytest.mark.parametrize("kind", JOBS)
def test_batch_replay_after_restart_is_idempotent(
    spark, awkward_dir, tmp_path, stopped_at, kind
):
    table_name, reference_sql = JOBS[kind]
    config = Configuration.from_folder(spark, awkward_dir)
    args_by_job = {
        monitors.BillingUsage: [config.calculations],
        StreamingBonuses: [config, TODAY],
    }
    args_by_job[CampaignSpend] = [read_table(spark, awkward_dir, "bonus_results")]
    extra_args = args_by_job.get(kind, [])
    stream = replay(read_table(spark, awkward_dir, table_name))
    with stopped_at(kind, "apply", call=2, after=True):
        kind(spark, str(tmp_path), *extra_args).catch_up(stream)
    assert assert_matches_sql(
        kind(spark, str(tmp_path), *extra_args).catch_up(stream),
        awkward_dir,
        reference_sql,
    )


def test_streaming_snapshots_match_reference_ingest(spark, small_dir):
    expected = plain_ingest.snapshot_offers(stored_rows(small_dir, "feed_archives"))
    assert collect_row_counts(stream_market_ingest(spark, small_dir)) == to_row_counts(
        expected, OFFERS_SCHEMA.names
    )


def test_ingest_resumes_after_interruption_between_table_commits(
    spark, awkward_dir, tmp_path, stopped_at
):
    stream = replay(read_table(spark, awkward_dir, "feed_archives"))
    with stopped_at(Journal, "append", call=6):
        StreamingIngest(spark, str(tmp_path)).catch_up(stream)
    job = StreamingIngest(spark, str(tmp_path))
    archives = stored_rows(awkward_dir, "feed_archives")
    assert collect_row_counts(job.catch_up(stream)) == to_row_counts(
        plain_ingest.snapshot_offers(archives), OFFERS_SCHEMA.names
    )
    rejected = [
        result
        for result in plain_ingest.validate_archives(archives)
        if "offers" not in result
    ]
    quarantined = collect_row_counts(job.quarantine(), "archive_id", "reason")
    assert quarantined == to_row_counts(rejected, ["archive_id", "status"])


def test_correction_promotes_next_lot_and_supersedes_late_original(
    spark, tmp_path, arrive
):
    job = StreamingIngest(spark, f"{tmp_path}/job")

    def ingest_and_get_providers(*archives: dict) -> list[str]:
        return sorted(
            row.provider for row in arrive(job, "feed_archives", *archives).collect()
        )

    def make_timestamp(hour: int) -> datetime:
        return datetime(2024, 1, 16, hour, tzinfo=UTC)

    two_lots = (
        make_archive_row(record(1, "first")),
        make_archive_row(record(1, "hidden"), lot_id=2),
    )
    assert ingest_and_get_providers(*two_lots) == ["first"]
    assert ingest_and_get_providers(
        make_archive_row(archive_id=3, received_at=make_timestamp(12))
    ) == ["hidden"]
    assert ingest_and_get_providers(
        make_archive_row(
            record(5, "late"), archive_id=4, received_at=make_timestamp(10)
        )
    ) == ["hidden"]


def test_first_offer_of_day_disables_fallback_for_all_locations(
    spark, tmp_path, arrive
):
    tables_dir = write_tables(
        tmp_path / "tables", area_assignment=[{}, dict(city=None)]
    )
    job = StreamingBonuses(
        spark, f"{tmp_path}/job", Configuration.from_folder(spark, tables_dir), TODAY
    )

    def ingest_and_get_bonuses(*offers: dict) -> Counter:
        return collect_row_counts(
            arrive(job, "market_snapshots", *offers), "city", "nc"
        )

    old_offers = [
        dict(snapshot_date=YESTERDAY),
        dict(snapshot_date=YESTERDAY, city=None),
    ]
    assert ingest_and_get_bonuses(*old_offers) == Counter([("Müden", 30), (None, 30)])
    assert ingest_and_get_bonuses(dict(offer_id=9, price_sum_net=540)) == Counter(
        [("Müden", 40)]
    )
    assert ingest_and_get_bonuses(old_offers[1] | dict(offer_id=3)) == Counter(
        [("Müden", 40)]
    )
    assert ingest_and_get_bonuses(dict(offer_id=8, provider="OWN")) == Counter()


def test_late_row_retracts_alert(spark, tmp_path, arrive):
    job = monitors.OwnRankAlerts(spark, f"{tmp_path}/job")
    alerts = arrive(
        job, "market_snapshots", dict(snapshot_date=YESTERDAY, provider="OWN"), {}
    )
    assert collect_row_counts(alerts, "alert", "previous_rank", "own_rank") == Counter(
        [("lost", 2, None)]
    )
    assert arrive(job, "market_snapshots", dict(provider="OWN", offer_rank=3)).isEmpty()


def test_late_lot_rewrites_only_affected_rankings(spark, tmp_path, arrive):
    job = StreamingIngest(spark, f"{tmp_path}/job")
    initial_df = arrive(
        job,
        "feed_archives",
        make_archive_row(*(record(town=f"town {n}") for n in range(50))),
    )
    updated_df = arrive(
        job, "feed_archives", make_archive_row(record(), archive_id=2, lot_id=2)
    )
    written_df = spark.read.parquet(
        *set(updated_df.inputFiles()) - set(initial_df.inputFiles())
    )
    assert updated_df.count() == 51
    assert set(collect_row_counts(written_df, "city")) == {("Müden",)}
    assert job.publish() == [("2024-01-16", "Gas_Privat")] and job.publish() == []
    assert job.snapshots.read().count() == 51


def test_multi_file_table_is_streamed_in_place(spark, tmp_path):
    make_df(spark, "signups", *[{}] * 12).repartition(6).write.parquet(
        f"{tmp_path}/signups.parquet"
    )
    batches = []
    stream = replay_table(spark, str(tmp_path), "signups").selectExpr(
        "input_file_name()"
    )
    writer = stream.writeStream.foreachBatch(
        lambda batch, _: batches.append(batch.collect())
    )
    query = writer.trigger(availableNow=True).start(
        checkpointLocation=f"{tmp_path}/state"
    )
    query.awaitTermination()
    assert len(batches) >= 3
    assert (
        sum("/signups.parquet/" in file for batch in batches for (file,) in batch) == 12
    )
