"""Near-duplicate vector detection using random-hyperplane LSH and sorted-neighbourhood search.

Each pass hashes every vector to a code of sign bits from random hyperplanes. Vectors at a small
angle agree in most bits, so they tend to be neighbours when sorted by code. Each vector is compared
with a bounded window of those neighbours, and the verified edges from all passes are merged into
connected components.

With skewed data, a bucket of vectors that share a code prefix can exceed the window. Oversized
buckets get an all-pairs comparison in bounded tiles, skipping pairs within the bucket's largest
component. Two similar vectors that share a prefix in any pass are therefore always connected,
regardless of how many others sort between them.

A window finds only some of the edges in a dense component, so exact edge counts are computed
afterwards without materializing the edges. Vectors within half the threshold angle of their
component's centroid (the core) are guaranteed to match each other. All others (the rim) are
compared in bounded tiles. Joins on a component or on a duplicated vector are salted against skew.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_max,
    array_min,
    arrow_udf,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    exists,
    explode,
    floor,
    forall,
    greatest,
    inline,
    isnotnull,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    posexplode,
    sequence,
    sha2,
    shiftright,
    sort_array,
    sqrt,
    struct,
    to_json,
    transform,
    try_divide,
    when,
    xxhash64,
    zip_with,
)

from bonusgrid.llm.arrays import list_array
from bonusgrid.llm.columns import bind
from bonusgrid.llm.components import with_duplicate_group
from bonusgrid.llm.lookups import salted_lookup_join
from bonusgrid.operators.ordered import running_totals
from bonusgrid.sources.workspace import stage
from bonusgrid.tasks.forest import to_stars

CODE_BITS = 63
VECTORS_PER_BLOCK = 1_024


def link_vectors(
    vectors: DataFrame,
    cosine: float = 0.98,
    window: int = 64,
    recall: float = 0.999,
    seed: int = 0,
) -> DataFrame:
    """Link rows with the same `label` whose `embedding` cosine similarity is at least `cosine`.

    Runs enough passes to find a pair at the threshold with probability at least `recall`, for any
    distribution of vectors. A dense cluster of vectors whose similarity is below the threshold
    takes time quadratic in its size.

    Returns one row per input row, with `vec_id`, `n_links` (number of other rows linked directly),
    `component_id` (the smallest id in its component) and `kept` (whether that is its own id).

    A row is never linked if its id or label is null, or if its vector is null, empty, zero, or
    contains a null or non-finite value. Vectors of different dimensions are not compared. Duplicate
    rows count as separate vectors that link to each other. Other columns are ignored. Empty input
    produces empty output.
    """
    if not (0 < cosine < 1 and 0 < recall < 1 and 0 < window <= VECTORS_PER_BLOCK):
        raise ValueError(
            "cosine and recall lie between 0 and 1, and a window within one block"
        )
    rows = vectors.select(col("vec_id").cast("long"), "label", "embedding")
    keyed = rows.withColumn("digest", when(_is_valid_vector(), _digest()))
    nodes = stage(
        keyed.dropna(subset="digest")
        .groupBy("digest", "label", "embedding")
        .agg(F.min("vec_id").alias("first_id"), count("*").alias("copies"))
        .withColumn("node", monotonically_increasing_id())
    )
    (max_per_label,) = nodes.groupBy("label").count().agg(F.max("count")).first()
    num_passes = required_passes(max_per_label or 0, cosine, window, recall)
    codes = _compute_hash_codes(nodes, num_passes, seed)
    groups = _assign_duplicate_groups(
        nodes, _window_links(nodes, codes, cosine, window)
    )
    buckets = _oversized_buckets(
        codes, groups, _prefix_bit_count(max_per_label or 0, window), window
    )
    bucket_edges = stage(_link_oversized_buckets(nodes, buckets, cosine))
    if not bucket_edges.isEmpty():
        groups = _assign_duplicate_groups(
            nodes, groups.filter("node != group").union(bucket_edges)
        )
    multi_node_groups = groups.filter("node != group").select("group").distinct()
    members = nodes.join(
        salted_lookup_join(groups, stage(multi_node_groups), ["group"]), "node"
    )
    link_counts = _count_links(stage(members), cosine)
    results = nodes.select("digest", "first_id", "copies", "node").join(
        link_counts, "node", "left"
    )
    join_key = coalesce("digest", col("vec_id").cast("string")).alias("digest")
    key_counts = nodes.select("digest", col("copies").alias("count"))
    enriched = salted_lookup_join(
        keyed.select("vec_id", join_key),
        stage(results),
        ["digest"],
        key_counts,
        keep_unmatched=True,
    )
    component_id = coalesce("component_id", "first_id", "vec_id")
    return enriched.select(
        "vec_id",
        (coalesce("reached", "copies", lit(1)) - 1).alias("n_links"),
        component_id.alias("component_id"),
        component_id.eqNullSafe(col("vec_id")).alias("kept"),
    )


def required_passes(num_vectors: int, cosine: float, window: int, recall: float) -> int:
    """Return the passes needed for a threshold pair to share a prefix with probability `recall`."""
    collision_prob = (1 - math.acos(cosine) / math.pi) ** _prefix_bit_count(
        num_vectors, window
    )
    return math.ceil(math.log1p(-recall) / math.log1p(-collision_prob))


def _prefix_bit_count(num_vectors: int, window: int) -> int:
    """Return the prefix length that splits uniform codes into buckets that fit in a window."""
    return math.ceil(math.log2(max(2, num_vectors / window)))


def _assign_duplicate_groups(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    return stage(with_duplicate_group(nodes.select("node"), "node", edges, "group"))


def _is_valid_vector() -> Column:
    is_finite = forall("embedding", lambda x: F.abs(x) < math.inf)
    is_nonzero = exists("embedding", lambda x: x != 0)
    return isnotnull("vec_id") & isnotnull("label") & is_finite & is_nonzero


def _digest() -> Column:
    return sha2(to_json(struct("label", "embedding")), 256)


def _normalize_embeddings(embeddings: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Return equal-dimension vectors as L2-normalized rows. Scaling first prevents overflow."""
    matrix = (
        pc.list_flatten(embeddings)
        .to_numpy()
        .astype(float)
        .reshape(len(embeddings), -1)
    )
    matrix /= np.abs(matrix).max(axis=1, keepdims=True)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def _compute_hash_codes(nodes: DataFrame, num_passes: int, seed: int) -> DataFrame:
    """Return one narrow row per vector and pass, with the LSH `code` to sort by."""

    @arrow_udf("array<long>")
    def hash_embeddings(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for embeddings in batches:
            dims = pc.list_value_length(embeddings).to_numpy()
            codes = np.zeros((len(dims), num_passes), np.int64)
            for dim in np.unique(dims):
                unit_vecs = _normalize_embeddings(embeddings.filter(dims == dim))
                rng = np.random.default_rng([seed, dim])
                for pass_idx in range(num_passes):
                    signs = unit_vecs @ rng.standard_normal((dim, CODE_BITS)) > 0
                    codes[dims == dim, pass_idx] = signs @ (1 << np.arange(CODE_BITS))
            yield list_array(np.full(len(codes), num_passes), codes.ravel())

    hash_cols = {"length": F.size("embedding"), "codes": hash_embeddings("embedding")}
    hashed = nodes.withColumns(hash_cols).select(
        "node", "first_id", "label", *hash_cols
    )
    return (
        stage(hashed)
        .select("*", posexplode("codes").alias("pass", "code"))
        .drop("codes")
    )


def _window_links(
    nodes: DataFrame, codes: DataFrame, cosine: float, window: int
) -> DataFrame:
    """Return spanning edges for the components found by the sliding windows of all passes.

    Each pass is ranked globally and split into equal-sized blocks. Each block overlaps the next by
    one window, so no neighbours are missed at block boundaries.
    """
    size = VECTORS_PER_BLOCK
    sort_keys = ["label", "code", "first_id"]
    ranked = running_totals(codes, ["pass", "length"], sort_keys, {"rank": lit(1)})
    rank = col("rank")
    node_ranks = ranked.groupBy("node").agg(
        collect_list(struct("pass", "rank")).alias("seats")
    )
    blocks = sequence(floor(greatest(rank - window, lit(0)) / size), floor(rank / size))

    def compare_neighbours(block: pa.Table) -> pa.Table:
        block = block.sort_by("rank")
        unit_vecs = _normalize_embeddings(block["embedding"])
        ids = block["node"].to_numpy()
        labels = pc.index_in(block["label"], block["label"].unique()).to_numpy()
        endpoints = []
        for offset in range(1, window + 1):
            is_similar = (
                np.einsum("ij,ij->i", unit_vecs[:-offset], unit_vecs[offset:]) >= cosine
            )
            src = np.flatnonzero(is_similar & (labels[:-offset] == labels[offset:]))
            endpoints.append([ids[src], ids[src + offset]])
        edges = pa.record_batch(list(np.hstack(endpoints)), ["one", "other"])
        return pa.Table.from_batches(to_stars([edges]))

    return (
        nodes.join(node_ranks, "node")
        .select("node", "label", "embedding", inline("seats"))
        .withColumn("block", explode(blocks))
        .groupBy("pass", F.size("embedding"), "block")
        .applyInArrow(compare_neighbours, "one long, other long")
    )


def _oversized_buckets(
    codes: DataFrame, groups: DataFrame, num_bits: int, window: int
) -> DataFrame:
    """Return the nodes of each prefix bucket (`crowd`) that exceeds a window and spans groups.

    Each node is assigned a `block`, to be compared with the bucket's first `partners` blocks. The
    largest group occupies the last blocks and is compared only with the other groups, which keeps
    large sets of near-duplicates cheap.
    """
    keys = ["pass", "length", "label", "prefix"]
    size = VECTORS_PER_BLOCK
    prefixed = codes.withColumn("prefix", shiftright("code", CODE_BITS - num_bits))
    bucketed = stage(prefixed.join(groups, "node").select(*keys, "node", "group"))
    minor_count = col("count") - col("major.count")
    oversized = stage(
        bucketed.groupBy(*keys, "group")
        .count()
        .groupBy(keys)
        .agg(
            F.sum("count").alias("count"),
            F.max(struct("count", "group")).alias("major"),
        )
        .filter((col("count") > window + 1) & (minor_count > 0))
        .withColumn("crowd", monotonically_increasing_id())
    )
    minor_blocks = ceil(minor_count / size)
    major_blocks = ceil(col("major.count") / size)
    in_major = col("group") == col("major.group")
    node_hash = xxhash64("node")
    block = when(in_major, minor_blocks + pmod(node_hash, major_blocks))
    return salted_lookup_join(
        bucketed, oversized, keys, oversized.select(*keys, "count")
    ).select(
        *("crowd", "node", "group"),
        block.otherwise(pmod(node_hash, minor_blocks)).alias("block"),
        when(in_major, minor_blocks)
        .otherwise(minor_blocks + major_blocks)
        .alias("partners"),
    )


def _link_oversized_buckets(
    nodes: DataFrame, buckets: DataFrame, cosine: float
) -> DataFrame:
    """Return spanning edges between matching groups in each bucket. A tile is a pair of blocks."""

    def compare_blocks(tile: pa.Table) -> pa.Table:
        unit_vecs = _normalize_embeddings(tile["embedding"])
        groups = tile["group"].to_numpy()
        low, high = (
            pc.equal(tile["block"], tile[side]).to_numpy() for side in ("low", "high")
        )
        is_cross_group = np.not_equal.outer(groups[low], groups[high])
        src, dst = np.nonzero(
            is_cross_group & (unit_vecs[low] @ unit_vecs[high].T >= cosine)
        )
        edges = pa.record_batch([groups[low][src], groups[high][dst]], ["one", "other"])
        return pa.Table.from_batches(to_stars([edges]))

    tile_keys = {"low": least("block", "partner"), "high": greatest("block", "partner")}
    return (
        nodes.join(buckets, "node")
        .withColumn("partner", explode(sequence(lit(0), col("partners") - 1)))
        .withColumns(tile_keys)
        .select("crowd", "group", "embedding", "block", *tile_keys)
        .groupBy("crowd", *tile_keys)
        .applyInArrow(compare_blocks, "one long, other long")
    )


def _count_links(members: DataFrame, cosine: float) -> DataFrame:
    """Return each node's `component_id` and matching row count (`reached`), own rows included."""
    flagged = stage(_with_core_flag(members, cosine))
    group_stats = flagged.groupBy("group").agg(
        F.min("first_id").alias("component_id"),
        F.sum(when(col("in_core"), col("copies"))).alias("core_rows"),
        ceil(count("*") / VECTORS_PER_BLOCK).alias("blocks"),
        ceil(count_if(~col("in_core")) / VECTORS_PER_BLOCK).alias("rim_blocks"),
    )
    enriched = salted_lookup_join(flagged, stage(group_stats), ["group"])

    def assign_tiles(
        df: DataFrame, is_rim_side: bool, block_col: str, other_col: str
    ) -> DataFrame:
        """Hash each node to a block on its side and replicate it for every block on the other."""
        return df.select(
            *("group", "node", "embedding", "copies", "in_core"),
            lit(is_rim_side).alias("is_rim_seat"),
            pmod(xxhash64("node"), block_col).alias(block_col),
            explode(sequence(lit(0), col(other_col) - 1)).alias(other_col),
        )

    def count_matches(tile: pa.Table) -> pa.Table:
        unit_vecs = _normalize_embeddings(tile["embedding"])
        copies = tile["copies"].to_numpy()
        is_rim = tile["is_rim_seat"].to_numpy()
        adjacency = unit_vecs[is_rim] @ unit_vecs[~is_rim].T >= cosine
        match_counts = np.zeros(len(tile), np.int64)
        match_counts[is_rim] = adjacency @ copies[~is_rim]
        match_counts[~is_rim] = (copies[is_rim] @ adjacency) * tile[
            "in_core"
        ].to_numpy()[~is_rim]
        return pa.table({"node": tile["node"], "reached": match_counts})

    rim_nodes = assign_tiles(
        enriched.filter("NOT in_core"), True, "rim_blocks", "blocks"
    )
    all_nodes = assign_tiles(
        enriched.filter("rim_blocks > 0"), False, "blocks", "rim_blocks"
    )
    tiles = rim_nodes.unionByName(all_nodes).groupBy("group", "rim_blocks", "blocks")
    rim_counts = tiles.applyInArrow(count_matches, "node long, reached long")
    core_counts = enriched.select(
        "node", "component_id", when(col("in_core"), col("core_rows")).alias("reached")
    )
    return (
        core_counts.unionByName(rim_counts, allowMissingColumns=True)
        .groupBy("node")
        .agg(
            F.min("component_id").alias("component_id"),
            F.sum("reached").alias("reached"),
        )
    )


def _with_core_flag(members: DataFrame, cosine: float) -> DataFrame:
    """Add `in_core`: whether a node is within half the threshold angle of its group's centroid."""

    def dot(left: Column, right: Column) -> Column:
        products = zip_with(left, right, lambda a, b: a * b)
        return aggregate(products, lit(0.0), lambda acc, x: acc + x)

    def normalize(vector: Column) -> Column:
        def divide(values: Column, divisor: Column) -> Column:
            return bind(
                divisor, lambda d: transform(values, lambda x: try_divide(x, d))
            )

        scaled = divide(vector, greatest(array_max(vector), -array_min(vector)))
        return bind(scaled, lambda values: divide(values, sqrt(dot(values, values))))

    unit_vec = normalize(col("embedding"))
    sums = (
        members.select("group", posexplode(unit_vec)).groupBy("group", "pos").sum("col")
    )
    indexed_sums = collect_list(struct("pos", col("sum(col)").alias("sum")))
    centroids = sums.groupBy("group").agg(
        sort_array(indexed_sums)["sum"].alias("centre")
    )
    # The epsilon prevents rounding errors from putting a borderline node in the core.
    in_core = (
        dot(unit_vec, normalize(col("centre"))) > math.cos(math.acos(cosine) / 2) + 1e-9
    )
    return salted_lookup_join(members, stage(centroids), ["group"]).select(
        "group",
        "node",
        "embedding",
        "copies",
        "first_id",
        in_core.eqNullSafe(True).alias("in_core"),
    )
