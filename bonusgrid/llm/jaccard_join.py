"""Exact self-join of documents on the Jaccard similarity of their word shingles.

Documents with identical shingle sets are deduplicated. Two similar sets share a minimum number of
PartEnum signatures (see `signatures`), and each signature is either *rare* (found in few sets) or
*common*. Every similar pair therefore falls into one of two cases:

- Rare signatures account for a substantial fraction of that minimum. These are counted per pair.
- Both sets have many common signatures. Such sets are mostly boilerplate or belong to a large
  near-duplicate cluster, and their buckets are too large for all-pairs comparison. They are
  re-bucketed by individual shingle (see `_crowd`). Each set is first compared with its bucket's
  *pivot* (the most central set), and only those still not connected to the pivot are compared with
  the rest of the bucket.

Every candidate pair is verified against the full shingle sets. Heavily duplicated sets, frequent
shingles and the pivots of large clusters are hot keys, so every join on them is salted.
"""

from collections.abc import Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    bit_count,
    ceil,
    col,
    count,
    dense_rank,
    desc,
    explode,
    floor,
    greatest,
    least,
    lit,
    min_by,
    pmod,
    sequence,
    size,
    struct,
    when,
)

from bonusgrid.llm.arrays import (
    list_array,
    ragged_indices,
    run_start_mask,
    rechunk_batches,
)
from bonusgrid.llm.components import with_duplicate_group
from bonusgrid.llm.lookups import salted_lookup_join
from bonusgrid.llm.postings import bucket_count, group_postings
from bonusgrid.llm.signatures import (
    NUM_BANDS,
    PARITY_WORDS,
    ShingleSets,
    min_shared_signatures,
    generate_signatures,
)
from bonusgrid.operators.placement import broadcast_if_small
from bonusgrid.sources.workspace import stage

MOST_HOLDERS_OF_RARE = 16
CROWD_MEMBERS_PER_TASK = 2_000

_SET = ["set_id", "check"]
_LINKABLE = "size > 0 AND doc_id IS NOT NULL"
_POSTING = np.dtype(
    [("signature", "u4"), ("set_id", "i8"), ("band", "u1"), ("common", "?")]
)


class JaccardJoin:
    """Finds documents whose shingle sets have a Jaccard similarity of at least `percent` percent.

    `docs` must have `doc_id` and `text`; other columns are ignored. Text is split on ASCII
    whitespace, with A-Z lowercased. A document's set holds the 64-bit hashes of its distinct
    n-grams of `shingle_words` words. A shorter text is a single shingle. Null or blank texts have
    empty sets and match nothing; rows with a null id also match nothing. Rows that share an id are
    treated as one document with the matches of all its texts. Empty input produces empty output.

    `docs` is scanned several times and must have a deterministic row order, as a stored table does.
    """

    def __init__(self, docs: DataFrame, percent: int = 80, shingle_words: int = 5):
        if not 0 < percent <= 100 or shingle_words < 1:
            raise ValueError(
                "percent must be from 1 to 100, and a shingle needs a word"
            )
        self._texts = docs.select(col("doc_id").cast("long"), "text")
        self._percent = percent
        self._shingle_words = shingle_words

    def components(self) -> DataFrame:
        """Return each row's `doc_id`, `n_shingles` and `component_id` (its component's minimum id)."""
        exact_edges = self.copies().filter("doc_id != representative")
        initial_pairs = stage(
            self._verify(self._rare_pairs.union(self._pairs_with_centres()))
        )
        initial_edges = exact_edges.union(initial_pairs.select("left_id", "right_id"))
        grouped_index = with_duplicate_group(
            self._crowd, "representative", initial_edges, "group"
        )
        remaining_pairs = self._verify(self._pairs_across_groups(stage(grouped_index)))
        edges = initial_edges.union(remaining_pairs.select("left_id", "right_id"))
        doc_sizes = self._members.select("doc_id", col("size").alias("n_shingles"))
        return with_duplicate_group(doc_sizes, "doc_id", edges, "component_id")

    def copies(self) -> DataFrame:
        """Map each `doc_id` that has shingles to its `representative`, the minimum id with an
        identical shingle set."""
        sets = self._distinct_sets
        joined = salted_lookup_join(
            self._members.filter(_LINKABLE), sets, _SET, counts=sets
        )
        return joined.select("doc_id", "representative")

    def pairs(self) -> DataFrame:
        """Return all similar pairs of representatives as `left_id`, `right_id` and `jaccard`.

        The number of pairs is quadratic in cluster size. `components` avoids enumerating them.
        """
        common_pairs = self._pairs_across_groups(
            self._crowd.withColumn("group", col("set_id"))
        )
        return self._verify(self._rare_pairs.union(common_pairs))

    @cached_property
    def _members(self) -> DataFrame:
        return stage(
            _compute_set_digests(self._texts, self._shingle_words, with_shingles=False)
        )

    @cached_property
    def _distinct_sets(self) -> DataFrame:
        grouped_by_set = self._members.filter(_LINKABLE).groupBy(_SET)
        representative = F.min("doc_id").alias("representative")
        return stage(grouped_by_set.agg(representative, count("*").alias("count")))

    @cached_property
    def _candidates(self) -> DataFrame:
        return stage(_match_signatures(self._texts, self._percent, self._shingle_words))

    @property
    def _rare_pairs(self) -> DataFrame:
        return self._candidates.filter("left != right")

    @cached_property
    def _sets(self) -> DataFrame:
        """Shingles of the candidate sets only, so most documents are not processed again."""
        candidate_ids = self._candidates.select(
            explode(array("left", "right")).alias("set_id")
        )
        candidate_sets = self._distinct_sets.join(candidate_ids.distinct(), "set_id")
        doc_ids = broadcast_if_small(
            candidate_sets.select(col("representative").alias("doc_id"))
        )
        texts = self._texts.join(doc_ids, "doc_id", "left_semi").distinct()
        shingle_sets = _compute_set_digests(
            texts, self._shingle_words, with_shingles=True
        )
        return stage(shingle_sets.withColumnRenamed("doc_id", "representative"))

    @cached_property
    def _crowd(self) -> DataFrame:
        """Prefix-filter index of the sets with many common signatures.

        Each set is indexed under every shingle that could be the rarest one it shares with a
        similar set. Their overlap is then limited to that shingle and the more frequent ones, which
        caps the other set's size at `reach`. Large buckets are salted using the `part` column.
        """
        common_set_ids = self._candidates.filter("left = right").select(
            col("left").alias("set_id")
        )
        set_shingles = self._sets.join(
            broadcast_if_small(common_set_ids), "set_id", "left_semi"
        ).select(
            "set_id", "representative", "size", explode("shingles").alias("shingle")
        )
        shingle_counts = stage(
            set_shingles.groupBy("shingle").count().filter("count > 1")
        )
        set_key = ["set_id", "representative"]
        frequency_window = Window.partitionBy(set_key).orderBy(desc("count"), "shingle")
        overlap = col("overlap").cast("long")
        percent = self._percent
        return stage(
            salted_lookup_join(
                set_shingles, shingle_counts, ["shingle"], counts=shingle_counts
            )
            .withColumn("overlap", dense_rank().over(frequency_window))
            .filter(100 * overlap >= percent * col("size"))
            .withColumn(
                "reach", floor(overlap * (100 + percent) / percent) - col("size")
            )
            .withColumn("part", pmod("set_id", _parts()))
            .join(self._sets.select(*set_key, "parity"), set_key)
        )

    def _pairs_with_centres(self) -> DataFrame:
        pivot = _pivot_value(struct("set_id", "size", "reach", "parity")).alias("other")
        return self._plausible(
            _with_bucket_aggregates(self._crowd, pivot).filter("set_id != other.set_id")
        )

    def _pairs_across_groups(self, prefix_index: DataFrame) -> DataFrame:
        """Return candidate pairs that share a bucket but are not yet in the same `group`.

        At least one set of each pair is outside the pivot's group, so only those sets probe the
        bucket, and only if its minimum `size` and maximum `reach` allow a match.
        """
        probe_sets = _with_bucket_aggregates(
            prefix_index,
            _pivot_value(col("group")).alias("central_group"),
            F.min("size").alias("least_size"),
            F.max("reach").alias("most_reach"),
        ).filter(
            "group != central_group AND reach >= least_size AND size <= most_reach"
        )
        other = struct("set_id", "size", "reach", "parity", "group").alias("other")
        return self._plausible(
            _replicate_across_salts(probe_sets)
            .join(prefix_index.select("shingle", "part", other), ["shingle", "part"])
            .filter("group != other.group")
            .filter("other.group = central_group OR set_id < other.set_id")
        )

    def _plausible(self, pairs: DataFrame) -> DataFrame:
        """Return the (set, `other`) pairs that pass the size (`reach`) and parity filters."""
        hamming_distance = sum(
            bit_count(col("parity")[word].bitwiseXOR(col("other.parity")[word]))
            for word in range(PARITY_WORDS)
        )
        max_scaled_distance = (100 - self._percent) * (col("size") + col("other.size"))
        id_cols = ["set_id", "other.set_id"]
        return (
            pairs.filter("size <= other.reach AND other.size <= reach")
            .filter((100 + self._percent) * hamming_distance <= max_scaled_distance)
            .select(least(*id_cols).alias("left"), greatest(*id_cols).alias("right"))
        )

    def _verify(self, pairs: DataFrame) -> DataFrame:
        sets = self._sets.select("set_id", "representative", "shingles")
        joined = distinct_pairs = stage(pairs.distinct())
        for side in ("left", "right"):
            set_lookup = sets.toDF(side, f"{side}_id", f"{side}_set")
            joined = salted_lookup_join(
                joined, set_lookup, [side], counts=distinct_pairs.groupBy(side).count()
            )
        id_cols = ["left_id", "right_id"]
        overlap = size(array_intersect("left_set", "right_set")).cast("long")
        total_size = size("left_set").cast("long") + size("right_set")
        return joined.filter(
            (100 + self._percent) * overlap >= self._percent * total_size
        ).select(
            least(*id_cols).alias("left_id"),
            greatest(*id_cols).alias("right_id"),
            (overlap / (total_size - overlap)).alias("jaccard"),
        )


def drop_near_duplicates(
    docs: DataFrame, percent: int = 80, shingle_words: int = 5
) -> DataFrame:
    """Keep the document with the minimum id in each `JaccardJoin` component, with all its columns.

    Rows with no words or a null id match nothing and are kept. Rows with the same id and text are
    deduplicated.
    """
    components = (
        JaccardJoin(docs, percent, shingle_words).components().dropna(subset="doc_id")
    )
    row_counts = components.groupBy("doc_id", "component_id").count()
    duplicates = stage(row_counts.filter("doc_id != component_id OR count > 1"))
    deduplicated = docs.join(
        broadcast_if_small(duplicates.select("doc_id")), "doc_id", "left_anti"
    )
    repeated_ids = duplicates.filter("doc_id = component_id").select("doc_id")
    if not repeated_ids.isEmpty():
        repeated_docs = docs.join(
            broadcast_if_small(repeated_ids), "doc_id", "left_semi"
        )
        deduplicated = deduplicated.union(
            repeated_docs.dropDuplicates(["doc_id", "text"])
        )
    return deduplicated


def _parts() -> Column:
    """Return the number of salt values for the bucket of a shingle found in `count` sets."""
    return ceil(col("count") / CROWD_MEMBERS_PER_TASK)


def _replicate_across_salts(rows: DataFrame) -> DataFrame:
    return rows.withColumn("part", explode(sequence(lit(0), _parts() - 1)))


def _with_bucket_aggregates(prefix_index: DataFrame, *aggregates: Column) -> DataFrame:
    """Join bucket-level aggregates onto each row, replicating them across the bucket's salts."""
    bucket_stats = stage(prefix_index.groupBy("shingle", "count").agg(*aggregates))
    return prefix_index.join(
        _replicate_across_salts(bucket_stats).drop("count"), ["shingle", "part"]
    )


def _pivot_value(value: Column) -> Column:
    """Return `value` for the pivot, the set with the fewest shingles rarer than the bucket's."""
    return min_by(value, struct(col("size") - col("overlap"), "size", "set_id"))


def _compute_set_digests(
    texts: DataFrame, shingle_words: int, with_shingles: bool
) -> DataFrame:
    """Compute each row's set size, 128-bit digest (`set_id`, `check`) and, optionally, shingles."""

    def compute_digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rechunk_batches(batches):
            sets = ShingleSets(batch["text"], shingle_words)
            columns = {
                "doc_id": batch["doc_id"],
                "set_id": sets.digests(seed=1),
                "check": sets.digests(seed=2),
                "size": sets.sizes,
            }
            if with_shingles:
                columns["shingles"] = list_array(
                    sets.sizes, sets.shingles.view(np.int64)
                )
                columns["parity"] = list_array(
                    [PARITY_WORDS] * len(batch), sets.parities().ravel()
                )
            yield pa.record_batch(columns)

    schema = "doc_id long, set_id long, check long, size long"
    shingle_fields = (
        ", shingles array<long>, parity array<long>" if with_shingles else ""
    )
    return texts.mapInArrow(compute_digests, schema + shingle_fields)


def _match_signatures(texts: DataFrame, percent: int, shingle_words: int) -> DataFrame:
    """Return the (`left`, `right`) set pairs that share enough rare signatures. A set with too
    many common signatures for this filter to be reliable is also paired with itself."""
    max_rare_frequency = MOST_HOLDERS_OF_RARE

    def emit_postings(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        return _build_postings(batch, percent, shingle_words, max_rare_frequency)

    def reduce_postings(postings: np.ndarray) -> pa.Table:
        return _count_shared_signatures(postings, max_rare_frequency)

    schema = "left long, right long, band int, shared long"
    partial_counts = group_postings(
        texts, bucket_count(texts), _POSTING, emit_postings, reduce_postings, schema
    )
    min_shared = array(
        *(lit(min_shared_signatures(band)) for band in range(NUM_BANDS))
    )[col("band")]
    min_rare = ceil(min_shared / 4)
    threshold = when(col("left") == col("right"), min_shared - min_rare + 1).otherwise(
        min_rare
    )
    totals = partial_counts.groupBy("left", "right", "band").agg(
        F.sum("shared").alias("shared")
    )
    return totals.filter(col("shared") >= threshold).select("left", "right")


def _build_postings(
    batch: pa.RecordBatch, percent: int, shingle_words: int, max_rare_frequency: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the signature postings of a batch's distinct sets and the hashes used to bucket them.

    If a signature is already common within the batch, a single flagged posting marks it as common
    in its bucket. The rest only count towards their own sets, so they are partitioned by set id.
    """
    seen_ids = np.empty(0, np.int64)
    signature_chunks = [(np.empty(0, np.uint64), seen_ids, np.empty(0, np.uint8))]
    for chunk in rechunk_batches([batch]):
        sets = ShingleSets(chunk["text"], shingle_words)
        set_ids = sets.digests(seed=1)
        is_first = np.zeros(len(set_ids), bool)
        is_first[np.unique(set_ids, return_index=True)[1]] = True
        for band, hashes, rows in generate_signatures(
            sets, is_first & ~np.isin(set_ids, seen_ids), percent
        ):
            signature_chunks.append(
                (hashes, set_ids[rows], np.full(len(rows), band, np.uint8))
            )
        seen_ids = np.append(seen_ids, set_ids)
    hashes, set_ids, bands = map(np.concatenate, zip(*signature_chunks, strict=True))
    postings = np.zeros(len(hashes), _POSTING)
    postings["signature"], postings["set_id"], postings["band"] = hashes, set_ids, bands
    bucket_hashes = hashes >> np.uint64(32)
    sorted_hashes = np.sort(hashes)
    common_hashes = np.unique(
        sorted_hashes[max_rare_frequency:][
            sorted_hashes[max_rare_frequency:] == sorted_hashes[:-max_rare_frequency]
        ]
    )
    common_idx = np.flatnonzero(pc.is_in(hashes, pa.array(common_hashes)))
    postings["common"][common_idx] = True
    rebucket_idx = np.delete(
        common_idx, np.unique(hashes[common_idx], return_index=True)[1]
    )
    bucket_hashes[rebucket_idx] = set_ids[rebucket_idx].view(np.uint64)
    return postings, bucket_hashes


def _count_shared_signatures(postings: np.ndarray, max_rare_frequency: int) -> pa.Table:
    """Count the shared rare signatures per pair and the common signatures per set in `postings`."""
    keys = postings["signature"].astype(np.int64) * NUM_BANDS + postings["band"]
    order = np.argsort(keys)
    is_run_start = run_start_mask(keys[order])
    indices = order[
        ~(is_run_start & np.roll(is_run_start, -1)) | postings["common"][order]
    ]
    indices = indices[
        np.lexsort(
            [~postings["common"][indices], postings["set_id"][indices], keys[indices]]
        )
    ]
    indices = indices[run_start_mask(keys[indices], postings["set_id"][indices])]
    set_ids = postings["set_id"][indices]
    bands = postings["band"][indices].astype(np.int32)
    frequencies = np.diff(
        np.append(np.flatnonzero(run_start_mask(keys[indices])), len(indices))
    )
    signature_idx, num_preceding = ragged_indices(frequencies)
    is_flagged = (
        np.bincount(signature_idx, postings["common"][indices], len(frequencies)) > 0
    )
    is_common = (is_flagged | (frequencies > max_rare_frequency))[signature_idx]
    right, offset = ragged_indices(np.where(is_common, 1, num_preceding))
    left = np.where(is_common[right], right, right - offset - 1)
    pairs = pa.table(
        {"left": set_ids[left], "right": set_ids[right], "band": bands[right]}
    )
    pair_counts = pairs.group_by(pairs.column_names, use_threads=False).aggregate(
        [([], "count_all")]
    )
    return pair_counts.rename_columns({"count_all": "shared"})
