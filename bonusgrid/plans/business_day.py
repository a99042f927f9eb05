"""Daily pipeline: ingest deliveries, calculate bonuses, bill the runs and publish price sheets."""

from dataclasses import dataclass
from datetime import UTC, date, datetime
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from bonusgrid.functions.dates import business_date
from bonusgrid.operators.pricing import MarginPolicy
from bonusgrid.plans.calculation.configuration import Configuration
from bonusgrid.plans.calculation.engine import Calculation, usable_snapshot_dates
from bonusgrid.plans.calculation.job import ResultStore
from bonusgrid.plans.export.job import Export
from bonusgrid.plans.ingest.deliveries import ingest_landing
from bonusgrid.plans.ingest.snapshots import read_stored_market
from bonusgrid.settings import (
    DELIVERY_DATE,
    OWN_PROVIDER,
    SALES_ORGANISATION,
    SHEET_PREFIX,
)
from bonusgrid.sources.archives import land_archives
from bonusgrid.sources.files import Journal, Location
from bonusgrid.sources.tables import read_archives, read_market, read_results
from bonusgrid.sources.workspace import new_scratch_path

STAGES = ("ingest", "calculate", "bill", "export")


@dataclass(frozen=True)
class BusinessDay:
    """Pipeline for one business day, using a working directory that persists across days.

    The directory contains `landing`, `snapshots`, `quarantine`, `results`, `billing`, `exports`
    and the logs. `archives` holds registered deliveries that have not been landed yet. Snapshots
    and runs missing from the directory are read directly from `market_history` and
    `results_history`.
    """

    spark: SparkSession
    run_date: date
    work_dir: str
    config: Configuration
    archives: DataFrame | None = None
    market_history: DataFrame | None = None
    results_history: DataFrame | None = None
    own_provider: str = OWN_PROVIDER
    policy: MarginPolicy = MarginPolicy.SPEND_MARGIN
    sales_organisation: str = SALES_ORGANISATION
    sheet_prefix: str = SHEET_PREFIX

    def run(self, until: str = STAGES[-1]) -> dict[str, dict]:
        """Run pending stages through `until` and return each completed stage's journal entry.

        A stage is recorded only after its output is written, so an interrupted stage is rerun.
        Stages are idempotent: a rerun produces the same tables and no duplicate charge.
        """
        journal = Journal(self.spark, f"{self.work_dir}/progress/{self.run_date}")
        completed = {entry["stage"]: entry for entry in journal.entries()}
        steps = (self._ingest, self._calculate, self._bill, self._export)
        for stage, step in zip(STAGES[: STAGES.index(until) + 1], steps, strict=False):
            if stage not in completed:
                completed[stage] = {"stage": stage, **step()}
                journal.append(completed[stage])
        return completed

    def price_sheets(self) -> DataFrame:
        """Run any pending stages and return the rows of the published price sheets."""
        self.run()
        return self._prepared_export.rows

    def _ingest(self) -> dict:
        landing_dir = Location(self.spark, f"{self.work_dir}/landing")
        date_dir = landing_dir / str(self.run_date)
        date_dir.make_folder()
        if self.archives is not None:
            is_run_date = business_date(col("received_at")) == self.run_date
            land_archives(self.archives.filter(is_run_date), landing_dir.uri)
        report = ingest_landing(
            self.spark,
            date_dir.uri,
            f"{self.work_dir}/snapshots",
            f"{self.work_dir}/quarantine",
        )
        return {
            "feeds": sorted(feed for _, feed in report.snapshots),
            "failed": report.rejections(),
        }

    def _calculate(self) -> dict:
        days = [self.run_date]
        snapshot_dir = f"{self.work_dir}/snapshots"
        market = read_stored_market(
            self.spark, snapshot_dir, usable_snapshot_dates(days), self.market_history
        )
        calculation = Calculation(
            market, self.config, days, self.own_provider, self.policy
        )
        outcomes = self._store.save(calculation, self.run_date)
        failures = {str(run.calculation_id): run.failure for run in outcomes}
        return {"failed": {key: reason for key, reason in failures.items() if reason}}

    def _bill(self) -> dict:
        runs = {
            run.calculation_id: run
            for run in self._store.outcomes()
            if run.day == self.run_date
        }
        self._store.bill(
            runs.values(), datetime.now(UTC), charge_id=f"day-{self.run_date}"
        )
        return {}

    def _export(self) -> dict:
        export = self._prepared_export
        export.write_bundles(f"{self.work_dir}/exports", self.sheet_prefix)
        return export.outcome()

    @cached_property
    def _store(self) -> ResultStore:
        return ResultStore(self.spark, self.work_dir)

    @cached_property
    def _prepared_export(self) -> Export:
        results = self._store.results.read_over(self.results_history)
        return Export.prepare(
            results, self.config.tariffs, None, self.sales_organisation
        )


def daily_bonus_run(
    spark: SparkSession,
    data_dir: str,
    day: date = DELIVERY_DATE,
    work_dir: str | None = None,
) -> DataFrame:
    """Run or resume the daily pipeline on the tables in `data_dir` and return its price sheets."""
    return BusinessDay(
        spark,
        day,
        work_dir or new_scratch_path(spark, "business-day"),
        Configuration.from_folder(spark, data_dir),
        archives=read_archives(spark, data_dir),
        market_history=read_market(spark, data_dir),
        results_history=read_results(spark, data_dir),
    ).price_sheets()
