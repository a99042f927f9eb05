"""Connected components and PageRank implemented with joins and aggregations."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    posexplode,
    when,
)

from bonusgrid.operators.placement import salted_join
from bonusgrid.sources.workspace import checkpoint, stage
from bonusgrid.tasks.forest import to_stars

ITERATIONS_PER_CHECKPOINT = 5

_ALL_NODES = -1


def with_component(
    df: DataFrame, node_col: str, edges: DataFrame, output_col: str
) -> DataFrame:
    """Label each node with its component's smallest node, given undirected two-column `edges`."""
    labels = _component_stars(edges).toDF(node_col, output_col)
    return df.join(labels, node_col, "left").withColumn(
        output_col, coalesce(output_col, node_col)
    )


def _component_stars(edges: DataFrame) -> DataFrame:
    """Return an edge from every non-root node to its root, the smallest node of its component.

    This alternates the large-star and small-star steps of Kiveris et al., "Connected Components
    in MapReduce and Beyond" (2014), whose number of passes is polylogarithmic in the graph's size.
    Both steps are aggregations and joins, so no task has to hold a high-degree node's neighbours.
    """
    pairs = edges.select(
        greatest(*edges.columns).alias("high"), least(*edges.columns).alias("low")
    )
    while True:
        pairs = checkpoint(
            pairs.distinct().mapInArrow(to_stars, pairs.schema).distinct()
        )
        if _is_star_forest(pairs):
            return pairs
        pairs = _small_star(checkpoint(_large_star(pairs)))


def _min_neighbours(pairs: DataFrame) -> DataFrame:
    return pairs.groupBy("high").agg(F.min("low").alias("lowest"))


def _large_star(pairs: DataFrame) -> DataFrame:
    parents = _min_neighbours(pairs).withColumnRenamed("high", "low")
    return pairs.join(parents, "low", "left").select(
        "high", coalesce("lowest", "low").alias("low")
    )


def _small_star(pairs: DataFrame) -> DataFrame:
    child = when(col("low") == col("lowest"), col("high")).otherwise(col("low"))
    return (
        pairs.join(_min_neighbours(pairs), "high")
        .select(child, "lowest")
        .toDF("high", "low")
    )


def _is_star_forest(pairs: DataFrame) -> bool:
    """Check whether every node with an edge to a smaller node has degree one."""
    endpoints = pairs.select(posexplode(array("low", "high")).alias("is_high", "node"))
    degrees = endpoints.groupBy("node").agg(
        F.max("is_high").alias("is_high"), count("*").alias("edges")
    )
    return degrees.filter("is_high = 1 AND edges > 1").isEmpty()


def page_rank(
    nodes: DataFrame, edges: DataFrame, iterations: int, damping: float
) -> DataFrame:
    """Compute each `node`'s PageRank `score` in a fixed number of iterations from uniform scores.

    `edges` has `source`, `target` and `share`, the fraction of the source's score sent along the
    edge. A dangling node (one without outgoing edges) distributes its score over all nodes.

    The contribution common to all nodes is stored once, as the score of a virtual node with a copy
    of every node's edges. Any score not propagated along a node's edges goes to that virtual node.
    Each iteration is then a single join and sum.
    """
    node_ids = stage(nodes.select("node", monotonically_increasing_id().alias("id")))
    num_nodes = node_ids.count()
    if not num_nodes:
        return nodes.select("node", lit(0.0).alias("score"))
    virtual_id = lit(_ALL_NODES).cast("long")
    damped_edges = (
        edges.join(node_ids.toDF("source", "id"), "source")
        .join(node_ids.toDF("target", "next"), "target")
        .select("id", "next", (col("share") * damping).alias("weight"))
    )
    links = stage(
        damped_edges.union(
            damped_edges.select("id", virtual_id, -col("weight") / num_nodes)
        )
        .union(node_ids.select("id", virtual_id, lit(1 / num_nodes)))
        .withColumn("id", explode(array("id", virtual_id)))
        .groupBy("id", "next")
        .agg(F.sum("weight").alias("weight"))
    )
    scores = nodes.sparkSession.range(1).select(
        virtual_id.alias("id"), lit(1 / num_nodes).alias("score")
    )
    join_links = salted_join(links, "id")
    for iteration in range(1, iterations + 1):
        contributions = join_links(scores).groupBy(col("next").alias("id"))
        scores = contributions.agg(F.sum(col("score") * col("weight")).alias("score"))
        if iteration % ITERATIONS_PER_CHECKPOINT == 0 or iteration == iterations:
            scores = checkpoint(scores)
    (base_score,) = scores.filter(col("id") == virtual_id).select("score").first()
    score = coalesce("score", lit(0.0)) + base_score
    return node_ids.join(scores, "id", "left").select("node", score.alias("score"))
