"""Provider analytics: PageRank strength, repricing groups and geographic reach."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    nullif,
    struct,
    when,
)

from bonusgrid.operators.graph import page_rank, with_component
from bonusgrid.operators.placement import broadcast_if_small
from bonusgrid.operators.rankings import (
    ranked_offers_with_strategy,
    daily_price_changes,
    place_hash,
)
from bonusgrid.operators.similarity import self_join_pairs, set_signature
from bonusgrid.schemas import LOCATION_KEY, RANKING_KEY, SNAPSHOT_KEY
from bonusgrid.settings import TOP_RANK
from bonusgrid.sources.store import StoredTable
from bonusgrid.sources.tables import read_market
from bonusgrid.sources.workspace import new_scratch_path, stage

DAMPING = 0.85
PAGERANK_ITERATIONS = 20
MIN_AGREEMENTS = 5
# A sketch of 2**14 registers has a standard error below one percent.
SKETCH_PRECISION = 14


def compute_provider_pagerank(
    market: DataFrame, iterations: int = PAGERANK_ITERATIONS
) -> DataFrame:
    """Compute PageRank, counting each offer as a vote for the provider ranked directly above it."""
    offers, strategy = ranked_offers_with_strategy(market)
    provider = col("provider")
    provider_offers = offers.filter(provider.isNotNull()).select(
        *RANKING_KEY, "offer_rank", provider.alias("source")
    )
    # Keep non-voting offers with a null target so that every provider appears as a source.
    vote_counts = stage(
        strategy.with_previous(provider_offers, "offer_rank", "source", "above")
        .groupBy("source", nullif(col("above"), col("source")).alias("target"))
        .agg(count_if(col("above") != col("source")).alias("votes"))
    )
    outgoing_votes = vote_counts.select(
        col("source").alias("node"), col("votes").alias("cast"), lit(0).alias("got")
    )
    providers = stage(
        outgoing_votes.union(
            vote_counts.filter("votes > 0").select("target", lit(0), "votes")
        )
        .groupBy("node")
        .agg(F.sum("cast").alias("votes_cast"), F.sum("got").alias("votes_received"))
    )
    edges = (
        vote_counts.filter("votes > 0")
        .join(providers.withColumnRenamed("node", "source"), "source")
        .withColumn("share", col("votes") / col("votes_cast"))
    )
    scored = providers.join(page_rank(providers, edges, iterations, DAMPING), "node")
    return scored.withColumnsRenamed({"node": "provider", "score": "strength"})


def find_repricing_groups(
    market: DataFrame, min_agreements: int = MIN_AGREEMENTS
) -> DataFrame:
    """Group providers into connected components based on matching price changes.

    Two providers co-occur when both change their unit price at the same location from one day to
    the next. They share an edge if the changes are equal at least `min_agreements` times and in
    at least half of their co-occurrences.

    Providers with identical sets of price changes are collapsed into one representative, so the
    edges among them are counted without being materialised.
    """
    event_key = struct(*LOCATION_KEY, *SNAPSHOT_KEY).alias("occasion")
    changes = stage(
        daily_price_changes(market)
        .filter("move != 0")
        .select("provider", event_key, "move")
    )
    provider_signatures = stage(
        changes.groupBy("provider").agg(
            count("*").alias("moves"), set_signature("occasion", "move").alias("habit")
        )
    )
    representatives = stage(
        provider_signatures.filter(col("moves") >= min_agreements)
        .groupBy("habit", "moves")
        .agg(F.min("provider").alias("provider"), count("*").alias("twins"))
    )
    nodes = broadcast_if_small(representatives.select("provider"))
    edges = stage(
        _build_repricing_edges(
            changes.join(nodes, "provider", "left_semi"), min_agreements
        )
    )
    neighbour_counts = (
        edges.union(edges.select("b", "a"))
        .join(representatives.withColumnRenamed("provider", "b"), "b")
        .groupBy(col("a").alias("provider"))
        .agg(F.sum("twins").alias("partners"))
    )
    components = with_component(representatives, "provider", edges, "group_name")
    sizes = components.groupBy("group_name").agg(F.sum("twins").alias("group_size"))
    signature_stats = components.join(sizes, "group_name").join(
        neighbour_counts, "provider", "left"
    )
    return provider_signatures.join(
        signature_stats.drop("provider"), ["habit", "moves"], "left"
    ).select(
        "provider",
        "moves",
        (coalesce("twins", lit(1)) - 1 + coalesce("partners", lit(0))).alias("links"),
        coalesce("group_name", "provider").alias("group_name"),
        coalesce("group_size", lit(1)).alias("group_size"),
    )


def build_daily_reach_sketches(market: DataFrame) -> DataFrame:
    """Build HyperLogLog sketches of distinct offer locations per commodity, provider and day."""

    def sketch_locations(condition: Column) -> Column:
        return hll_sketch_agg(when(condition, place_hash()), SKETCH_PRECISION)

    group_key = ("commodity", "provider", "snapshot_date")
    return (
        market.filter(col("provider").isNotNull())
        .groupBy(*group_key)
        .agg(
            count("*").alias("offers"),
            sketch_locations(lit(True)).alias("places"),
            sketch_locations(col("offer_rank") <= TOP_RANK).alias("top3_places"),
        )
    )


def merge_reach_sketches(daily_sketches: DataFrame) -> DataFrame:
    """Merge daily sketches to estimate reach over any set of days without rescanning the market."""
    return daily_sketches.groupBy("commodity", "provider").agg(
        F.sum("offers").alias("offers"),
        count("*").alias("listed_days"),
        *(
            hll_sketch_estimate(hll_union_agg(name)).alias(name)
            for name in ("places", "top3_places")
        ),
    )


def provider_strength(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score providers with PageRank, giving more weight to outranking strong competitors."""
    return compute_provider_pagerank(read_market(spark, data_dir))


def provider_repricing_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report groups of providers that reprice together and so act as a single competitor."""
    return find_repricing_groups(read_market(spark, data_dir))


def approx_provider_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each provider's distinct listed and top-ranked locations from stored sketches."""
    sketches = StoredTable(spark, new_scratch_path(spark, "reach"), ["snapshot_date"])
    sketches.replace(build_daily_reach_sketches(read_market(spark, data_dir)))
    return merge_reach_sketches(sketches.read())


def _build_repricing_edges(changes: DataFrame, min_agreements: int) -> DataFrame:
    """Build edges between providers with a single self-join on location and snapshot.

    Providers with fewer than `min_agreements` changes matching any other provider's are pruned
    before the join.
    """
    agreements = changes.groupBy("occasion", "move").count().filter("count > 1")
    match_counts = (
        changes.join(agreements, ["occasion", "move"], "left_semi")
        .groupBy("provider")
        .count()
    )
    candidates = broadcast_if_small(match_counts.filter(col("count") >= min_agreements))
    num_matches = count_if(col("a.move") == col("b.move"))
    return (
        self_join_pairs(
            changes.join(candidates, "provider", "left_semi"), "occasion", "provider"
        )
        .groupBy(col("a.provider").alias("a"), col("b.provider").alias("b"))
        .agg(
            ((num_matches >= min_agreements) & (2 * num_matches >= count("*"))).alias(
                "linked"
            )
        )
        .filter("linked")
        .drop("linked")
    )
