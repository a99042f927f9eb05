"""Connected components of the duplicate graph."""

import math
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

from bonusgrid.operators.graph import with_component
from bonusgrid.sources.workspace import stage
from bonusgrid.tasks.forest import to_stars

EDGES_PER_TASK = 500_000


def with_duplicate_group(
    df: DataFrame, node_col: str, edges: DataFrame, output_col: str
) -> DataFrame:
    """Add `output_col`, the minimum node id in the connected component of `node_col`.

    `edges` is an undirected, two-column edge list. Duplicates form many small, dense components,
    so contracting large batches of edges locally leaves little work for the distributed passes.
    """
    edges_per_task = EDGES_PER_TASK

    def contract_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer = []
        for batch in batches:
            buffer.append(batch)
            if sum(map(len, buffer)) >= edges_per_task:
                yield from to_stars([pa.concat_batches(buffer)])
                buffer = []
        if buffer:
            yield from to_stars([pa.concat_batches(buffer)])

    staged_edges = stage(edges.toDF("one", "other"))
    num_partitions = max(1, math.ceil(staged_edges.count() / edges_per_task))
    star_edges = staged_edges.coalesce(num_partitions).mapInArrow(
        contract_edges, staged_edges.schema
    )
    return with_component(df, node_col, star_edges, output_col)
