"""Benchmark contamination detection for training documents, based on winnowing.

Documents and benchmark items are fingerprinted with the minimum k-gram hash of each word window, so
a shared window produces the same fingerprint on both sides. The two sides are joined on fingerprint
and each match is extended word by word in both directions, so hash collisions do not affect results.

The corpus is scanned once and is not shuffled. A fixed-size bitmap of the benchmark fingerprints
lets each task filter out fingerprints that cannot match before the join.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_append,
    array_distinct,
    array_max,
    array_position,
    arrow_udf,
    bit_or,
    coalesce,
    col,
    collect_set,
    expr,
    flatten,
    inline,
    least,
    lit,
    pmod,
    sequence,
    shiftrightunsigned,
    size,
    sort_array,
    struct,
    transform,
    zip_with,
)

from bonusgrid.llm.arrays import (
    list_array,
    ragged_indices,
    run_start_mask,
    rechunk_arrays,
)
from bonusgrid.llm.columns import document_id, document_key, with_fields
from bonusgrid.llm.words import ALPHANUMERIC, TokenizedTexts
from bonusgrid.operators.placement import broadcast_if_small
from bonusgrid.sources.workspace import stage

BITMAP_WORDS = 1 << 20

_DOCUMENT = ["doc", "variant"]
_FINGERPRINTED = (
    "n_words long, prints array<struct<span: long, fingerprint: long, word: long, "
    "before: array<string>, after: array<string>>>"
)


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, window: int = 13, percent: int = 5
) -> DataFrame:
    """Measure how much of each document's `text` is covered by windows of benchmark `text`.

    Words are runs of digits, letters and non-ASCII characters, with A-Z lowercased. A window is
    `window` consecutive words of a benchmark item; a shorter item with at least one word counts as
    a single window.

    Returns one row per row of `docs`, with `doc_id`, `n_words`, `hit_words` (zero-based positions
    of the matched words), `n_hit`, the sorted `item_ids`, and `contaminated` (true if there is a
    match and at least `percent` percent of the words are matched). `variant` distinguishes
    different texts with the same id.

    Null and empty texts have no words. Duplicate rows and rows with a null id are evaluated like
    any other. Item ids are deduplicated; an item with a null id still matches but is not listed.
    Other columns are ignored. An empty benchmark matches nothing, and empty `docs` returns no rows.
    """
    item_fingerprints = stage(_item_fingerprints(benchmark, window))
    spans = sorted(
        span for (span,) in item_fingerprints.select("span").distinct().collect()
    )
    bitmap_bc = docs.sparkSession.sparkContext.broadcast(
        _build_bitmap(item_fingerprints)
    )
    texts = docs.select(*document_key(), "text")
    doc_fingerprints = stage(
        with_fields(texts, _fingerprint_text(spans, window, bitmap_bc)).drop("text")
    )

    item_lookup = item_fingerprints.select(
        "span",
        "fingerprint",
        struct("item_id", "needed", "before", "after").alias("item"),
    )
    start = col("word") - _common_prefix_length("before", "item.before")
    stop = col("word") + _common_prefix_length("after", "item.after")
    matches = (
        doc_fingerprints.select(*_DOCUMENT, inline("prints"))
        .join(broadcast_if_small(item_lookup), ["span", "fingerprint"])
        .withColumns({"start": start, "stop": stop})
        .filter("stop - start >= item.needed")
        .groupBy(_DOCUMENT)
        .agg(
            collect_set(struct("start", "stop")).alias("ranges"),
            collect_set("item.item_id").alias("item_ids"),
        )
    )
    matched_positions = flatten(
        transform("ranges", lambda hit: sequence(hit.start, hit.stop - 1))
    )
    n_hit = col("n_hit")
    return (
        doc_fingerprints.drop("prints")
        .join(matches, _DOCUMENT, "left")
        .select(
            document_id(),
            "n_words",
            coalesce(sort_array(array_distinct(matched_positions)), array()).alias(
                "hit_words"
            ),
            coalesce(sort_array("item_ids"), array()).alias("item_ids"),
            "variant",
        )
        .withColumn("n_hit", size("hit_words").cast("long"))
        .withColumn(
            "contaminated", (n_hit > 0) & (100 * n_hit >= percent * col("n_words"))
        )
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window: int = 13, percent: int = 5
) -> DataFrame:
    """Drop the rows that `find_contamination` flags as contaminated, preserving all columns."""
    contaminated = find_contamination(docs, benchmark, window, percent).filter(
        "contaminated"
    )
    contaminated_keys = broadcast_if_small(
        contaminated.select(struct("doc_id", "variant").alias("key"))
    )
    join_key = struct(col("doc_id").cast("long").alias("doc_id"), document_key()[1])
    return docs.join(
        contaminated_keys, join_key == contaminated_keys["key"], "left_anti"
    )


def _item_fingerprints(benchmark: DataFrame, window: int) -> DataFrame:
    """Return each item's fingerprints and its minimum match length in words (`needed`).

    Each item is winnowed with the longest `span` that fits it: either `window` or a smaller power
    of two. Documents are winnowed once per span used by the benchmark.
    """
    spans = [2**power for power in range((window - 1).bit_length())] + [window]
    items = with_fields(
        benchmark.select("item_id", "text"), _fingerprint_text(spans, window)
    )
    return (
        items.select(
            "item_id",
            least("n_words", lit(window)).alias("needed"),
            array_max("prints.span").alias("longest"),
            inline("prints"),
        )
        .filter("span = longest")
        .drop("longest", "word")
        .distinct()
    )


def _build_bitmap(item_fingerprints: DataFrame) -> np.ndarray:
    slot = pmod(shiftrightunsigned("fingerprint", 6), lit(BITMAP_WORDS)).alias("slot")
    bit_mask = expr("shiftleft(1L, int(fingerprint & 63))")
    slot_bits = (
        item_fingerprints.groupBy(slot).agg(bit_or(bit_mask).alias("bits")).toArrow()
    )
    bitmap = np.zeros(BITMAP_WORDS, np.int64)
    bitmap[slot_bits["slot"].to_numpy()] = slot_bits["bits"].to_numpy()
    return bitmap.view(np.uint64)


def _fingerprint_text(
    spans: Sequence[int], window: int, bitmap_bc: Broadcast | None = None
) -> Column:
    """Return a struct of the word count of `text` and its fingerprints with their context words."""

    @arrow_udf(_FINGERPRINTED)
    def winnow(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in rechunk_arrays(batches):
            yield _winnow(
                TokenizedTexts(texts, ALPHANUMERIC),
                spans,
                window,
                bitmap_bc and bitmap_bc.value,
            )

    return winnow("text")


def _winnow(
    words: TokenizedTexts, spans: Sequence[int], window: int, bitmap: np.ndarray | None
) -> pa.StructArray:
    chunks = [np.empty((3, 0), np.int64)]
    for span in spans:
        _, anchors, hashes = words.winnow(span // 2 + 1, span)
        is_first = run_start_mask(anchors)
        anchors = anchors[is_first]
        hashes = hashes[is_first]
        if bitmap is not None:
            in_bitmap = (
                bitmap[(hashes >> 6) % len(bitmap)] >> (hashes & 63) & 1
            ).astype(bool)
            anchors = anchors[in_bitmap]
            hashes = hashes[in_bitmap]
        chunks.append(
            np.stack([anchors, np.full(len(anchors), span), hashes.view(np.int64)])
        )
    table = np.hstack(chunks)
    anchors, anchor_spans, hashes = table[:, np.argsort(table[0])]
    start, stop = words.around(anchors, window - (anchor_spans // 2 + 1), window)

    def get_context_words(
        counts: np.ndarray, start_indices: np.ndarray, direction: int
    ) -> pa.Array:
        anchor_idx, offset = ragged_indices(counts)
        return list_array(
            counts, words.strings(start_indices[anchor_idx] + direction * offset)
        )

    fingerprints = {
        "span": anchor_spans,
        "fingerprint": hashes,
        "word": words.position[anchors],
        "before": get_context_words(anchors - start, anchors - 1, -1),
        "after": get_context_words(stop - anchors, anchors, 1),
    }
    counts_per_text = np.bincount(words.row[anchors], minlength=len(words.counts))
    fingerprint_lists = list_array(
        counts_per_text, pa.record_batch(fingerprints).to_struct_array()
    )
    return pa.record_batch(
        {"n_words": words.counts, "prints": fingerprint_lists}
    ).to_struct_array()


def _common_prefix_length(left_col: str, right_col: str) -> Column:
    """Return the length of the longest common prefix of two word array columns."""
    is_equal = zip_with(left_col, right_col, lambda left, right: left.eqNullSafe(right))
    return array_position(array_append(is_equal, False), False) - 1
