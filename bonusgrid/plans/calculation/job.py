"""Run calculations and persist their results, billing records and run log."""

import logging
import uuid
from collections.abc import Iterable, Sequence
from contextlib import closing
from dataclasses import asdict, dataclass
from datetime import UTC, date, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructField, StructType

from bonusgrid.functions.dates import days_between
from bonusgrid.operators.pricing import MarginPolicy
from bonusgrid.plans.calculation.configuration import Configuration
from bonusgrid.plans.calculation.engine import READY, Calculation
from bonusgrid.schemas import (
    BILLING_SCHEMA,
    CALCULATION_ID,
    RESULTS_SCHEMA,
    RUN_KEY,
    TEXT,
)
from bonusgrid.session import run_concurrently
from bonusgrid.settings import BACKFILL_PERIOD, OWN_PROVIDER, RUN_DATE, RUN_TIME
from bonusgrid.sources.files import Journal
from bonusgrid.sources.store import StagedWrite, StoredTable
from bonusgrid.sources.tables import create_local_df, read_market, read_results
from bonusgrid.sources.workspace import new_scratch_path

log = logging.getLogger(__name__)

# Format of a calculation's name on an invoice.
BILLING_NAME = "bonuscalculation %d"


@dataclass(frozen=True)
class RunOutcome:
    """The outcome of one calculation on one day. `failure` holds the reason if it failed."""

    day: date
    calculation_id: int
    department: str
    failure: str | None


class ResultStore:
    """The results table, billing ledger and run log, stored under one folder."""

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self.results = StoredTable(spark, f"{folder}/results", RUN_KEY, RESULTS_SCHEMA)
        self._charge_schema = StructType(
            [*BILLING_SCHEMA, StructField("charge_id", TEXT)]
        )
        self._charges = StoredTable(
            spark, f"{folder}/billing", ["charge_id"], self._charge_schema
        )
        self._log = Journal(spark, f"{folder}/run_log")

    def save(
        self,
        calculation: Calculation,
        day: date,
        staged_write: StagedWrite | None = None,
    ) -> list[RunOutcome]:
        """Atomically overwrite the results of the day's ready runs and log every run's outcome.

        A run with no output clears its partition. A failed run leaves its stored rows unchanged.
        Pass `staged_write` if the day's rows have already been staged.
        """
        ready_runs = [run for run in calculation.ready_runs() if run[0] == day]
        if ready_runs:
            self.results.publish(
                staged_write or self.results.draft(calculation.bands(day)),
                clear=ready_runs,
            )
        outcomes = [
            RunOutcome(
                run["date_calculated"],
                run[CALCULATION_ID],
                run["suffix"],
                failure=None if run["status"] == READY else run["status"],
            )
            for run in calculation.run_list
            if run["date_calculated"] == day
        ]
        for run in outcomes:
            if run.failure:
                log.warning(
                    "calculation %s failed on %s: %s",
                    run.calculation_id,
                    run.day,
                    run.failure,
                )
        self._log.append({"runs": [asdict(run) for run in outcomes]})
        return outcomes

    def outcomes(self) -> list[RunOutcome]:
        """Return all logged run outcomes, oldest first."""
        logged_runs = (run for entry in self._log.entries() for run in entry["runs"])
        return [
            RunOutcome(**run | {"day": date.fromisoformat(run["day"])})
            for run in logged_runs
        ]

    def finished_runs(self) -> set[tuple[date, int]]:
        """Return the (day, calculation id) of every run that has succeeded at least once."""
        return {
            (run.day, run.calculation_id) for run in self.outcomes() if not run.failure
        }

    def bill(
        self, outcomes: Iterable[RunOutcome], run_time: datetime, charge_id: str
    ) -> None:
        """Bill each successful run's department by stored row count. Idempotent per `charge_id`."""
        if (charge_id,) in self._charges.partitions():
            return
        successful_runs = {
            (run.day, run.calculation_id): run for run in outcomes if not run.failure
        }
        counts = self.results.read(successful_runs).groupBy(*RUN_KEY).count()
        amounts = {
            (day, calculation_id): row_count
            for day, calculation_id, row_count in counts.collect()
        }
        charges = (
            {
                "inserted": run_time,
                "department_responsible": run.department,
                "billing_name": BILLING_NAME % run.calculation_id,
                "amount": amounts.get(key, 0),
                "charge_id": charge_id,
            }
            for key, run in successful_runs.items()
        )
        self._charges.replace(
            create_local_df(self._spark, charges, self._charge_schema)
        )

    def ledger(self, charge_id: str | None = None) -> DataFrame:
        """Read the append-only billing ledger, optionally filtered by `charge_id`."""
        return self._charges.read(charge_id and [(charge_id,)]).drop("charge_id")


def run_calculations(
    market: DataFrame,
    config: Configuration,
    store: ResultStore,
    run_date: date,
    *,
    calculation_ids: Sequence[int] | None = None,
    own_provider: str = OWN_PROVIDER,
    policy: MarginPolicy = MarginPolicy.SPEND_MARGIN,
    run_time: datetime | None = None,
) -> list[RunOutcome]:
    """Calculate one day's bonuses, store them and bill each successful calculation.

    A calculation fails if its feed has no snapshot for that day or the day before, or if it has
    no valid internal cost. A failure does not stop the other calculations.
    """
    selected_config = config.limited_to(calculation_ids)
    outcomes = store.save(
        Calculation(market, selected_config, [run_date], own_provider, policy), run_date
    )
    store.bill(outcomes, run_time or datetime.now(UTC), charge_id=uuid.uuid4().hex)
    return outcomes


def run_backfill(
    market: DataFrame,
    config: Configuration,
    store: ResultStore,
    first_day: date,
    last_day: date,
    *,
    days_per_batch: int = 14,
    max_concurrent_days: int = 4,
    own_provider: str = OWN_PROVIDER,
    policy: MarginPolicy = MarginPolicy.SPEND_MARGIN,
) -> list[RunOutcome]:
    """Backfill a date range using each day's market data and configuration. Nothing is billed.

    Days in a batch share snapshot statistics and terms. Up to `max_concurrent_days` are calculated
    concurrently, and each is committed separately, in order. Runs already logged as successful
    are skipped, so a restart repeats only the days that were in progress.
    """
    successful_runs = store.finished_runs()
    days = days_between(first_day, last_day)
    outcomes = []
    for start in range(0, len(days), days_per_batch):
        batch = days[start : start + days_per_batch]
        skipped_runs = [run for run in successful_runs if run[0] in batch]
        calculation = Calculation(
            market, config, batch, own_provider, policy, skipped_runs
        )
        ready_days = sorted({day for day, _ in calculation.ready_runs()})
        write_tasks = (
            partial(store.results.draft, calculation.bands(day)) for day in ready_days
        )
        with closing(
            run_concurrently(market.sparkSession, write_tasks, max_concurrent_days)
        ) as staged_writes:
            for day in batch:
                outcomes += store.save(
                    calculation, day, next(staged_writes) if day in ready_days else None
                )
    return outcomes


def bonus_calculation(
    spark: SparkSession, data_dir: str, day: date = RUN_DATE
) -> DataFrame:
    """Return the bonus per tariff, location and consumption band, as stored by a fresh run."""
    return _run_and_store(_new_store(spark), spark, data_dir, day).results.read()


def bonus_calculation_within_margin(
    spark: SparkSession, data_dir: str, day: date = RUN_DATE
) -> DataFrame:
    """Calculate bonuses, accepting a cheaper target only if its bonus is within the margin cap."""
    policy = MarginPolicy.WITHIN_MARGIN
    return _run_and_store(
        _new_store(spark), spark, data_dir, day, policy=policy
    ).results.read()


def billing_append(
    spark: SparkSession, data_dir: str, day: date = RUN_DATE
) -> DataFrame:
    """Return the billing ledger after the day's scheduled run of all calculations."""
    run_time = datetime.combine(day, RUN_TIME)
    return _run_and_store(
        _new_store(spark), spark, data_dir, day, run_time=run_time
    ).ledger()


def bonus_results_replace(
    spark: SparkSession, data_dir: str, day: date = RUN_DATE
) -> DataFrame:
    """Return a copy of the results history after the day's runs overwrite their partitions."""
    store = _new_store(spark)
    store.results.replace(read_results(spark, data_dir))
    return _run_and_store(store, spark, data_dir, day).results.read()


def bonus_backfill(
    spark: SparkSession, data_dir: str, day: date = RUN_DATE
) -> DataFrame:
    """Backfill and return the bonuses for `day` and each day of the preceding week."""
    store = _new_store(spark)
    config = Configuration.from_folder(spark, data_dir)
    run_backfill(
        read_market(spark, data_dir), config, store, day - BACKFILL_PERIOD, day
    )
    return store.results.read()


def _new_store(spark: SparkSession) -> ResultStore:
    return ResultStore(spark, new_scratch_path(spark, "calculation"))


def _run_and_store(
    store: ResultStore, spark: SparkSession, data_dir: str, day: date, **options
) -> ResultStore:
    market = read_market(spark, data_dir)
    config = Configuration.from_folder(spark, data_dir)
    run_calculations(market, config, store, day, **options)
    return store
