"""The temporal holdout split for all models: train on history, test on the latest snapshot."""

from pyspark.sql import Column, DataFrame

from bonusgrid.operators.relational import key_in, latest_dates
from bonusgrid.schemas import SNAPSHOT_KEY


def in_latest_snapshot(market: DataFrame) -> Column:
    """Return a predicate matching the rows of each feed's latest snapshot in `market`."""
    latest_keys = (
        latest_dates(market, ["feed"], "snapshot_date").select(*SNAPSHOT_KEY).collect()
    )
    return key_in(market, SNAPSHOT_KEY, latest_keys)
