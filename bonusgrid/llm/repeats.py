"""Deduplicate passages that occur earlier in the corpus, using seed-and-extend matching.

1. *Seed.* Winnowing selects one anchor per window of words. Documents are joined on their anchors,
   and each later occurrence is paired only with the earliest one, so a passage shared by a million
   documents produces a million seeds.
2. *Extend.* Seeds on the same diagonal of a document pair are chained. The surrounding words of the
   earlier document are aligned with the later one, and the match is extended in both directions
   until the words differ.
3. *Match remaining windows.* A window that differs from its anchor's earliest occurrence may still
   equal another such window. All of its occurrences fail to match in the same way, so these windows
   are compared with each other in full.

Overlapping matches are then merged into maximal repeats.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, collect_set, floor, struct, substring

from bonusgrid.llm.arrays import (
    list_array,
    mix64,
    run_start_mask,
    iter_slices,
    rechunk_batches,
)
from bonusgrid.llm.columns import document_id, document_key
from bonusgrid.llm.lookups import salted_lookup_join
from bonusgrid.llm.postings import bucket_count, group_postings
from bonusgrid.llm.words import VERBATIM, TokenizedTexts
from bonusgrid.sources.workspace import stage

CHAIN_WORDS = 256

_DOCUMENT_KEY = ["doc", "variant"]
_POSITION_KEY = [*_DOCUMENT_KEY, "word"]
_SOURCE_POSITION_KEY = [f"source_{name}" for name in _POSITION_KEY]
_SOURCE_COLUMNS = [*_SOURCE_POSITION_KEY, "source_from", "source_to"]
# Within a batch, whether other occurrences link to this one (leads) or it links to one (follows).
_ROLE_COLUMNS = ["leads", "follows"]
# Each occurrence references the earliest known occurrence of its key and the byte range around it.
_OCCURRENCE_DTYPE = np.dtype(
    [("key", "u8"), ("check", "u8"), *((name, "?") for name in _ROLE_COLUMNS)]
    + [
        (name, "i8" if name.endswith("doc") else "i4")
        for name in _POSITION_KEY + _SOURCE_COLUMNS
    ]
)
_LINK_SCHEMA = "leads boolean, follows boolean, " + ", ".join(
    f"{name} {'long' if name.endswith('doc') else 'int'}"
    for name in _POSITION_KEY + _SOURCE_COLUMNS
)
_RESULT_SCHEMA = (
    "doc long, variant int, text string, n_words long, n_removed long, "
    "repeats array<struct<start: long, stop: long>>"
)


def remove_repeats(docs: DataFrame, window: int = 20, anchor: int = 8) -> DataFrame:
    """Remove from `text` every sequence of `window` words that also starts at an earlier position.

    Earlier means in a document with a smaller `doc_id`, or at a smaller offset in the same one.
    Words are split on ASCII whitespace and compared verbatim using 64-bit hashes. `anchor`, the
    number of words in a seed, only affects performance.

    For each input row, returns `doc_id`, the remaining `text` with its original whitespace,
    `n_words`, `n_removed` and `repeats`, the maximal ranges of removed word indices (zero-based,
    `stop` exclusive).

    Null or empty text has no words and is returned unchanged. Rows with the same id and text count
    as one document and get the same result. Different texts with the same id are ordered by hash,
    and null ids sort last. Other columns are ignored. Empty input produces empty output.

    `docs` is read several times and must have a deterministic row order, as a stored table does.
    """
    if not 1 <= anchor <= window:
        raise ValueError("an anchor needs between one word and a whole window")
    texts = docs.select(*document_key(), col("text").cast("binary"))
    num_buckets = bucket_count(texts)

    def find_anchors(batch: pa.RecordBatch) -> np.ndarray:
        words = TokenizedTexts(batch["text"], VERBATIM)
        _, anchor_starts, keys = words.winnow(anchor, window)
        is_first = run_start_mask(anchor_starts)
        occurrences = _build_occurrences(
            batch, words, anchor_starts[is_first], keys[is_first]
        )
        start, stop = words.around(anchor_starts[is_first], window - anchor, window)
        text_offsets = words.text_starts[words.row[start]]
        occurrences["source_from"] = words.starts[start] - text_offsets
        occurrences["source_to"] = words.ends[stop - 1] - text_offsets
        return occurrences

    def find_unmatched_windows(batch: pa.RecordBatch) -> np.ndarray:
        words = TokenizedTexts(batch["text"], VERBATIM)
        matched, in_chain = _extend_chains(words, batch["chains"], window, anchor)
        window_starts, anchor_starts, _ = words.winnow(anchor, window)
        starts = window_starts[in_chain[anchor_starts] & ~matched[window_starts]]
        occurrences = _build_occurrences(
            batch, words, starts, _window_hashes(words, starts, window, seed=1)
        )
        occurrences["check"] = _window_hashes(words, starts, window, seed=2)
        return occurrences

    def remove_matches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rechunk_batches(batches):
            words = TokenizedTexts(batch["text"], VERBATIM)
            matched, _ = _extend_chains(words, batch["chains"], window, anchor)
            word_offsets, fallback_starts = _flatten(words, batch["settled"])
            matched[word_offsets + fallback_starts.to_numpy()] = True
            starts = np.flatnonzero(matched)
            yield _remove_words(
                batch, words, _coverage_mask(len(words), starts, starts + window)
            )

    # All three joins with `texts` are in one query plan, so Spark shuffles the corpus only once.
    chains = _build_seed_chains(
        _resolve_links(
            stage(_find_repeat_occurrences(texts, find_anchors, num_buckets))
        ),
        texts,
    )
    fallback_matches = (
        _find_repeat_occurrences(
            texts.join(chains, _DOCUMENT_KEY), find_unmatched_windows, num_buckets
        )
        .groupBy(_DOCUMENT_KEY)
        .agg(collect_set("word").alias("settled"))
    )
    texts_with_matches = texts.join(chains, _DOCUMENT_KEY, "left").join(
        fallback_matches, _DOCUMENT_KEY, "left"
    )
    return texts_with_matches.mapInArrow(remove_matches, _RESULT_SCHEMA).select(
        document_id(), "text", "n_words", "n_removed", "repeats"
    )


def _find_repeat_occurrences(
    texts: DataFrame,
    find_occurrences: Callable[[pa.RecordBatch], np.ndarray],
    num_buckets: int,
) -> DataFrame:
    """Link every occurrence of a key, except the earliest, to an earlier occurrence.

    Only a batch's earliest occurrence of a key goes to that key's bucket. The others are linked to
    it map-side and salted across buckets, so the globally earliest is at most two links away.
    """

    def map_batch(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        occurrences = _link_to_earliest(
            np.concatenate(
                [find_occurrences(chunk) for chunk in rechunk_batches([batch])]
            )
        )
        occurrences["follows"] = _is_linked(occurrences)
        salt = np.arange(len(occurrences), dtype=np.uint64) * occurrences["follows"]
        return occurrences, occurrences["key"] + salt

    def reduce_bucket(occurrences: np.ndarray) -> pa.Table:
        occurrences = _link_to_earliest(occurrences)
        links = occurrences[_is_linked(occurrences)]
        return pa.table(
            {
                name: links[name].copy()
                for name in _ROLE_COLUMNS + _POSITION_KEY + _SOURCE_COLUMNS
            }
        )

    return group_postings(
        texts, num_buckets, _OCCURRENCE_DTYPE, map_batch, reduce_bucket, _LINK_SCHEMA
    )


def _resolve_links(links: DataFrame) -> DataFrame:
    """Resolve batch-local links to the earliest occurrence by following one more hop, if any."""
    next_hops = links.filter("leads").select(
        *(col(name).alias(f"source_{name}") for name in _POSITION_KEY),
        struct(*_SOURCE_COLUMNS).alias("next"),
    )
    source = coalesce("next", struct(*_SOURCE_COLUMNS)).alias("source")
    resolved_links = (
        links.filter("follows")
        .join(next_hops, _SOURCE_POSITION_KEY, "left")
        .select(*_POSITION_KEY, source)
    )
    direct_links = links.filter("NOT follows").select(*_POSITION_KEY, *_SOURCE_COLUMNS)
    return direct_links.union(resolved_links.select(*_POSITION_KEY, "source.*"))


def _build_seed_chains(seeds: DataFrame, texts: DataFrame) -> DataFrame:
    """Group each document's seeds into chains and attach the source passage to each chain.

    The chains of all copies of a passage reference the same source text, so the join is salted.
    """
    source_keys = ["source_doc", "source_variant"]
    diagonal = (col("word") - col("source_word")).alias("diagonal")
    grouped_seeds = seeds.groupBy(
        *_DOCUMENT_KEY, *source_keys, diagonal, floor(col("word") / CHAIN_WORDS)
    )
    bounds = grouped_seeds.agg(
        F.min("word").alias("first_seed"),
        F.max("word").alias("last_seed"),
        F.min("source_from").alias("start"),
        F.max("source_to").alias("stop"),
    )
    passage = substring("text", col("start") + 1, col("stop") - col("start"))
    chain = struct(
        "diagonal", "first_seed", "last_seed", passage.cast("string").alias("passage")
    )
    with_source_text = salted_lookup_join(
        stage(bounds), texts.toDF(*source_keys, "text"), source_keys
    )
    # Aggregating before this shuffle would sort a copy of the whole source text with every chain.
    repartitioned = with_source_text.select(
        *_DOCUMENT_KEY, chain.alias("chain")
    ).repartition(*_DOCUMENT_KEY)
    return repartitioned.groupBy(_DOCUMENT_KEY).agg(
        collect_set("chain").alias("chains")
    )


def _extend_chains(
    words: TokenizedTexts, chains: pa.ListArray, window: int, anchor: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return two per-word masks: whether the full window starting at the word matches a chain's
    source passage, and whether the word is inside a chain."""
    word_offsets, flat_chains = _flatten(words, chains)
    diagonal, first_seed, last_seed = (
        word_offsets + flat_chains.field(name).to_numpy()
        for name in ("diagonal", "first_seed", "last_seed")
    )
    # A passage starts `window - anchor` words before its first seed, clamped to its document start.
    aligned_starts = np.maximum(first_seed - (window - anchor), diagonal)
    matched = np.zeros(len(words), bool)
    for chunk in iter_slices(flat_chains.field("passage")):
        passages = TokenizedTexts(flat_chains.field("passage")[chunk], VERBATIM)
        aligned_indices = aligned_starts[chunk][passages.row] + passages.position
        row = words.row[first_seed[chunk]][passages.row]
        is_match = (aligned_indices >= words.first[row]) & (
            aligned_indices < words.first[row + 1]
        )
        is_match &= words.hashes.take(aligned_indices, mode="clip") == passages.hashes
        match_cumsum = np.concatenate([[0], np.cumsum(is_match)])
        starts = passages.window_starts(window)
        matched[
            aligned_indices[
                starts[match_cumsum[starts + window] - match_cumsum[starts] == window]
            ]
        ] = True
    return matched, _coverage_mask(len(words), first_seed, last_seed + 1)


def _build_occurrences(
    batch: pa.RecordBatch,
    words: TokenizedTexts,
    word_indices: np.ndarray,
    keys: np.ndarray,
) -> np.ndarray:
    """Build an occurrence record for each word index, with itself as the source."""
    occurrences = np.zeros(len(word_indices), _OCCURRENCE_DTYPE)
    occurrences["key"] = keys
    occurrences["word"] = occurrences["source_word"] = words.position[word_indices]
    for name in _DOCUMENT_KEY:
        occurrences[name] = occurrences[f"source_{name}"] = batch[name].to_numpy()[
            words.row[word_indices]
        ]
    return occurrences


def _is_linked(occurrences: np.ndarray) -> np.ndarray:
    return np.logical_or.reduce(
        [occurrences[name] != occurrences[f"source_{name}"] for name in _POSITION_KEY]
    )


def _link_to_earliest(occurrences: np.ndarray) -> np.ndarray:
    """Link each key's unlinked occurrences to the earliest of them, and drop duplicate records."""
    unlinked = np.flatnonzero(~_is_linked(occurrences))
    unlinked = unlinked[np.argsort(occurrences["key"][unlinked])]
    is_first = run_start_mask(occurrences["key"][unlinked])
    repeated = unlinked[~(is_first & np.roll(is_first, -1))]
    columns = [occurrences[name][repeated] for name in ("key", "check", *_POSITION_KEY)]
    order = np.lexsort(columns[::-1])
    repeated, columns = repeated[order], [column[order] for column in columns]
    is_first = run_start_mask(*columns[:2])
    earliest = repeated[is_first][np.cumsum(is_first) - 1]
    occurrences["leads"][earliest] = True
    for name in _SOURCE_COLUMNS:
        occurrences[name][repeated] = occurrences[name][earliest]
    duplicates = repeated[~run_start_mask(*columns)]
    return np.delete(occurrences, duplicates) if len(duplicates) else occurrences


def _window_hashes(
    words: TokenizedTexts, starts: np.ndarray, window: int, seed: int
) -> np.ndarray:
    hashes = np.full(len(starts), seed, np.uint64)
    for offset in range(window):
        hashes = mix64(hashes + words.hashes[starts + offset])
    return hashes


def _flatten(words: TokenizedTexts, lists: pa.ListArray) -> tuple[np.ndarray, pa.Array]:
    """Flatten per-text lists, pairing each element with the index of its text's first word."""
    lengths = pc.list_value_length(lists).fill_null(0).to_numpy()
    return np.repeat(words.first[:-1], lengths), lists.flatten()


def _coverage_mask(length: int, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
    deltas = np.bincount(starts, minlength=length + 1) - np.bincount(
        stops, minlength=length + 1
    )
    return np.cumsum(deltas[:length]) > 0


def _remove_words(
    batch: pa.RecordBatch, words: TokenizedTexts, remove_mask: np.ndarray
) -> pa.RecordBatch:
    """Remove the words flagged in `remove_mask` and return the batch's result rows."""
    boundaries = run_start_mask(remove_mask, words.row)
    first = np.flatnonzero(boundaries & remove_mask)
    last = np.flatnonzero(np.roll(boundaries, -1) & remove_mask)
    repeat_counts = np.bincount(words.row[first], minlength=len(batch))
    byte_ranges = zip(
        words.starts[first].tolist(), words.ends[last].tolist(), strict=True
    )
    texts = []
    for row, count in enumerate(repeat_counts.tolist()):
        cursor, segments = words.text_starts[row], []
        for _ in range(count):
            start, end = next(byte_ranges)
            segments.append(words.data[cursor:start])
            cursor = end
        texts.append(
            b"".join([*segments, words.data[cursor : words.text_starts[row + 1] - 1]])
        )
    null_mask = batch["text"].is_null().to_numpy(zero_copy_only=False)
    word_ranges = [words.position[first], words.position[last] + 1]
    return pa.record_batch(
        {
            "doc": batch["doc"],
            "variant": batch["variant"],
            "text": pa.array(texts, pa.binary(), mask=null_mask).view(pa.string()),
            "n_words": words.counts,
            "n_removed": np.bincount(words.row[remove_mask], minlength=len(batch)),
            "repeats": list_array(
                repeat_counts,
                pa.StructArray.from_arrays(word_ranges, ["start", "stop"]),
            ),
        }
    )
