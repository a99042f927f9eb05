"""Language identification with a string kernel.

The kernel counts the character n-grams of length up to `MAX_NGRAM_LENGTH` that two texts share,
normalised so that self-similarity is 1. Using the Nystroem approximation, each text is represented
by its kernel values against a small set of landmark texts, and a one-vs-rest ridge regression is
fitted for each language.
"""

import sys
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    arrow_udf,
    col,
    posexplode,
    row_number,
    shiftrightunsigned,
    xxhash64,
)

from bonusgrid.llm.arrays import binary_array, list_array, rechunk_arrays
from bonusgrid.llm.columns import with_fields
from bonusgrid.operators.placement import broadcast_if_small
from bonusgrid.sources.workspace import stage

UNDETERMINED = "und"
TEXTS_PER_LANGUAGE = 5_000
NUM_LANDMARKS = 256
RIDGE_PENALTY = 0.01
MAX_NGRAM_LENGTH = 4
# Width of the n-gram feature hash, in bits.
NGRAM_HASH_BITS = 15
TEXTS_PER_MATMUL = 128

_NUM_NGRAM_FEATURES = 1 << NGRAM_HASH_BITS
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)


class LanguageModel(NamedTuple):
    """Language labels and per-language n-gram weights.

    The weights are the product of the landmark n-gram features and the regression coefficients.
    Scoring with them is equivalent to scoring with the kernel and costs one thin matrix product.
    """

    languages: list[str]
    weights: np.ndarray


def train_language_model(
    docs: DataFrame,
    texts_per_language: int = TEXTS_PER_LANGUAGE,
    landmarks: int = NUM_LANDMARKS,
) -> LanguageModel:
    """Train on `text` and `lang`, hash-sampling about `texts_per_language` full texts per language.

    Rows with a null language or no letters are ignored, and duplicate texts count once. If no rows
    remain, the model has no languages. Each language needs at least one landmark, so `ValueError`
    is raised if there are more languages than `landmarks`.
    """
    labelled = docs.select("text", "lang").dropna().filter(col("text").rlike(r"\p{L}"))
    hashed = labelled.withColumn(
        "draw", shiftrightunsigned(xxhash64("text"), 11) / 2**53
    )
    distinct_texts = approx_count_distinct("draw").alias("texts")
    text_counts = broadcast_if_small(hashed.groupBy("lang").agg(distinct_texts))
    if (num_languages := text_counts.count()) > landmarks:
        raise ValueError(
            f"{num_languages} languages need more than {landmarks} landmarks"
        )
    letter_table_bc = docs.sparkSession.sparkContext.broadcast(_build_letter_table())

    @arrow_udf("binary")
    def pack_features(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for features in _iter_ngram_matrices(batches, letter_table_bc.value):
            packed = np.packbits(features > 0, axis=1)
            yield binary_array(
                np.arange(len(packed) + 1) * packed.shape[1], packed.ravel()
            )

    # Scaled by the text count, the uniform `draw` approximates a text's rank within its language.
    ranked = hashed.join(text_counts, "lang").withColumn(
        "draw", col("draw") * col("texts")
    )
    sampled_texts = ranked.filter(col("draw") < texts_per_language)
    sample = stage(
        sampled_texts.select(
            "lang", "draw", pack_features("text").alias("bits")
        ).distinct()
    )
    landmarks_per_language = landmarks // max(num_languages, 1)
    landmark_rows = (
        sample.filter(col("draw") < 2 * landmarks_per_language + 20)
        .withColumn(
            "place", row_number().over(Window.partitionBy("lang").orderBy("draw"))
        )
        .filter(col("place") <= landmarks_per_language)
    )
    landmark_table = landmark_rows.toArrow().sort_by(
        [("lang", "ascending"), ("place", "ascending")]
    )
    languages = landmark_table["lang"].unique().to_pylist()
    if not languages:
        return LanguageModel([], np.zeros((_NUM_NGRAM_FEATURES, 0), np.float32))

    basis = _unpack_and_normalise(landmark_table["bits"].to_pylist())
    moments = _compute_normal_equations(
        sample, landmark_table["bits"].to_pylist(), languages
    )
    gram, targets = np.hsplit(moments, [len(basis)])
    coefficients = np.linalg.lstsq(
        gram + RIDGE_PENALTY * (basis @ basis.T), targets, rcond=1e-10
    )[0]
    return LanguageModel(languages, basis.T @ coefficients.astype(np.float32))


def identify_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add `lang_pred`, the predicted language of the full `text`, and its confidence `score`.

    `score` is the predicted language's share of the total positive class score. Null texts and
    texts with no letters get `und` with score 0, as do all texts if the model has no languages.
    Ties go to the first language in sort order. Rows are scored independently, so ids may be null
    or duplicated. Existing `lang_pred` and `score` columns are overwritten, and all others pass
    through. Empty input produces empty output.
    """
    labels = pa.array([*model.languages, UNDETERMINED])
    model_bc = docs.sparkSession.sparkContext.broadcast(
        (model.weights, _build_letter_table())
    )

    @arrow_udf("lang_pred string, score double")
    def predict(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        weights, letter_table = model_bc.value
        for features in _iter_ngram_matrices(batches, letter_table):
            label_idx = np.full(len(features), len(labels) - 1)
            score = np.zeros(len(features))
            if weights.size:
                # Skip kernel normalisation, since it would scale all of a text's scores equally.
                raw_scores = (features @ weights).astype(float)
                clipped_scores = np.maximum(raw_scores, 0) + 1e-9
                has_letter = raw_scores.any(axis=1)
                label_idx[has_letter] = raw_scores.argmax(axis=1)[has_letter]
                score = has_letter * (
                    clipped_scores.max(axis=1) / clipped_scores.sum(axis=1)
                ).round(4)
            yield pa.record_batch(
                {"lang_pred": labels.take(label_idx), "score": score}
            ).to_struct_array()

    return with_fields(docs, predict("text"))


def _build_letter_table() -> np.ndarray:
    """Build a lookup table from each code point to its lowercase letter, or 0 for non-letters."""
    characters = map(chr, range(sys.maxunicode + 1))
    return np.fromiter(
        (c.isalpha() and ord(c.lower()[0]) for c in characters), np.uint32
    )


def _iter_ngram_matrices(
    batches: Iterator[pa.Array], letter_table: np.ndarray
) -> Iterator[np.ndarray]:
    """Yield binary n-gram feature matrices, one row per text. All non-letters map to one symbol."""
    for batch in rechunk_arrays(batches):
        for start in range(0, len(batch), TEXTS_PER_MATMUL):
            chunk = batch[start : start + TEXTS_PER_MATMUL].fill_null("").to_pylist()
            padding = " " * (MAX_NGRAM_LENGTH - 1)
            texts = [padding + text + padding for text in chunk]
            codes = letter_table.take(
                np.frombuffer("".join(texts).encode("utf-32-le"), np.uint32)
            )
            row_starts = np.repeat(
                np.arange(len(texts)) * _NUM_NGRAM_FEATURES, list(map(len, texts))
            )
            features = np.zeros((len(texts), _NUM_NGRAM_FEATURES), bool)
            hashes = np.zeros(len(codes), np.uint32)
            for _ in range(MAX_NGRAM_LENGTH):
                # Hash each n-gram from its last character and the hash of the preceding (n-1)-gram.
                hashes = (
                    np.roll(hashes ^ hashes >> 15, 1) + codes + np.uint32(1)
                ) * _HASH_MULTIPLIER
                features.ravel()[row_starts + (hashes >> 32 - NGRAM_HASH_BITS)] = True
            text_offsets = np.searchsorted(
                row_starts, np.arange(len(texts)) * _NUM_NGRAM_FEATURES
            )
            features[np.maximum.reduceat(codes, text_offsets) == 0] = False
            yield features.astype(np.float32)


def _unpack_and_normalise(packed: list[bytes]) -> np.ndarray:
    features = np.unpackbits(np.frombuffer(b"".join(packed), np.uint8)).reshape(
        -1, _NUM_NGRAM_FEATURES
    )
    norms = np.sqrt(
        np.maximum(features.sum(axis=1, keepdims=True), 1), dtype=np.float32
    )
    return features / norms


def _compute_normal_equations(
    sample: DataFrame, landmark_bits: list[bytes], languages: list[str]
) -> np.ndarray:
    """Return `[K'K | K'Y]` for the sample-to-landmark kernel matrix `K` and one-hot labels `Y`."""
    landmark_bits_bc = sample.sparkSession.sparkContext.broadcast(landmark_bits)
    shape = (len(landmark_bits), len(landmark_bits) + len(languages))

    def accumulate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        basis = _unpack_and_normalise(landmark_bits_bc.value)
        total = np.zeros(shape)
        for batch in batches:
            for start in range(0, len(batch), TEXTS_PER_MATMUL):
                chunk = batch[start : start + TEXTS_PER_MATMUL]
                kernel = (
                    _unpack_and_normalise(chunk["bits"].to_pylist()) @ basis.T
                ).astype(float)
                targets = np.equal.outer(chunk["lang"].to_pylist(), languages)
                total += kernel.T @ np.hstack([kernel, targets])
        yield pa.record_batch({"cells": list_array([total.size], total.ravel())})

    # Each task emits a full matrix, so coalesce to amortise that cost over many texts.
    num_partitions = max(1, sample.count() // (8 * len(landmark_bits)))
    partial_sums = sample.coalesce(num_partitions).mapInArrow(
        accumulate, "cells array<double>"
    )
    cells = (
        partial_sums.select(posexplode("cells"))
        .groupBy("pos")
        .agg(F.sum("col").alias("sum"))
    )
    return cells.toArrow().sort_by("pos")["sum"].to_numpy().reshape(shape)
