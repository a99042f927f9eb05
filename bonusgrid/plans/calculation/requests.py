"""Process run requests that specify their own campaign, feed and department."""

import uuid
from collections import Counter, defaultdict
from collections.abc import Sequence
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, format_string, lit, when

from bonusgrid.operators.pricing import total_bonus
from bonusgrid.operators.relational import union_all
from bonusgrid.plans.calculation.configuration import Configuration, RunRequest
from bonusgrid.plans.calculation.engine import READY, Calculation
from bonusgrid.plans.calculation.job import BILLING_NAME, ResultStore
from bonusgrid.schemas import CALCULATION_ID, CAMPAIGN_ID, MONEY_TOTAL

DONE = "done"


def run_requests(
    market: DataFrame,
    config: Configuration,
    store: ResultStore,
    day: date,
    requests: Sequence[RunRequest],
    **options,
) -> DataFrame:
    """Run and bill the requests in order, and report on each. A failure does not stop the rest.

    A successful request overwrites its calculation's rows for the day, regardless of campaign.
    Requests for different calculations are independent, so each calculation's first request runs
    in batch 1, its second in batch 2, and so on. The batch number is reported as `request_no`.
    """
    known_ids = {
        calculation_id
        for (calculation_id,) in config.calculations.select(CALCULATION_ID).collect()
    }
    if unknown_ids := {request.calculation_id for request in requests} - known_ids:
        raise ValueError(f"there are no calculations {sorted(unknown_ids)}")
    batches = defaultdict(list, {1: []})
    request_counts = Counter()
    for request in requests:
        request_counts[request.calculation_id] += 1
        batches[request_counts[request.calculation_id]].append(request)

    snapshot_stats = Calculation(market, config, [day]).census
    reports = []
    for request_no, batch in batches.items():
        batch_config = config.as_requested(batch)
        calculation = Calculation(
            market, batch_config, [day], known_census=snapshot_stats, **options
        )
        charge_id = uuid.uuid4().hex
        store.bill(store.save(calculation, day), datetime.now(UTC), charge_id)
        report = _build_run_report(calculation, store, charge_id)
        reports.append(report.withColumn("request_no", lit(request_no)))

    stored_counts = store.results.read().groupBy(CALCULATION_ID, CAMPAIGN_ID).count()
    is_done = col("status") == READY
    return (
        union_all(reports)
        .join(stored_counts, [CALCULATION_ID, CAMPAIGN_ID], "left")
        .select(
            CALCULATION_ID,
            col("request_no").cast("long"),
            CAMPAIGN_ID,
            "suffix",
            "feed",
            when(is_done, DONE).otherwise(col("status")).alias("status"),
            "amount",
            when(is_done, coalesce("bonus", lit(0)))
            .cast(MONEY_TOTAL)
            .alias("bonus_total"),
            coalesce("count", lit(0)).alias("stored_rows"),
        )
    )


def _build_run_report(
    calculation: Calculation, store: ResultStore, charge_id: str
) -> DataFrame:
    """Return each run with its charge and stored bonus total, unaffected by later overwrites."""
    results = store.results.read(calculation.ready_runs())
    bonus_totals = results.groupBy(CALCULATION_ID).agg(
        F.sum(total_bonus()).alias("bonus")
    )
    join_condition = col("billing_name") == format_string(BILLING_NAME, CALCULATION_ID)
    runs = calculation.runs.join(store.ledger(charge_id), join_condition, "left")
    return runs.join(bonus_totals, CALCULATION_ID, "left")
