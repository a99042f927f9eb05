"""SparkSession helpers for the CLI and local runs. The jobs themselves run on any session."""

from collections import deque
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Result = TypeVar("Result")


def build_session(
    master: str | None = None, options: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a session. `master` defaults to the one set by spark-submit."""
    builder = SparkSession.builder.appName("bonusgrid").config(
        map={
            "spark.sql.session.timeZone": "UTC",
            "spark.ui.showConsoleProgress": "false",
            # Recording a Python call site for every expression slows down building large plans.
            "spark.python.sql.dataFrameDebugging.enabled": "false",
            # A single daily run generates more classes than the default codegen cache holds.
            "spark.sql.codegen.cache.maxEntries": "1000",
            # By default, file listing launches one task per path.
            "spark.sql.sources.parallelPartitionDiscovery.parallelism": "64",
            **(options or {}),
        }
    )
    return (builder.master(master) if master else builder).getOrCreate()


def clone_session(spark: SparkSession, overrides: dict[str, str]) -> SparkSession:
    """Clone `spark` with SQL config overrides, leaving the original session unchanged."""
    new_session = spark.newSession()
    for key, value in (spark.conf.getAll | overrides).items():
        if spark.conf.isModifiable(key):
            new_session.conf.set(key, value)
    return new_session


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], Result]], max_workers: int
) -> Iterator[Result]:
    """Run up to `max_workers` independent Spark actions at a time and yield results in order.

    This lets one action use the cores that another leaves idle between stages. All actions inherit
    the caller's job group. Closing the iterator waits for running actions and submits no new ones.
    """
    with ThreadPoolExecutor(max_workers) as pool:
        futures = deque()
        for action in actions:
            # Each wrapper gets its own copy of the job properties, as a running query mutates them.
            futures.append(pool.submit(inheritable_thread_target(spark)(action)))
            if len(futures) == max_workers:
                yield futures.popleft().result()
        while futures:
            yield futures.popleft().result()


def local_session(
    cores: int | str = "*", memory: str = "4g", options: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a local-mode session tuned for development and tests."""
    return build_session(
        f"local[{cores}]",
        {
            "spark.sql.shuffle.partitions": "8",
            # Split small inputs into enough partitions to use every core.
            "spark.sql.files.openCostInBytes": "512k",
            "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
            "spark.driver.memory": memory,
            "spark.ui.enabled": "false",
            **(options or {}),
        },
    )
