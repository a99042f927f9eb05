"""A lexicon-based toxicity classifier that runs on deobfuscated text.

The classifier learns word and prefix features that indicate toxicity. Each distinct word that
matches a feature adds evidence, weighted by how unlikely it is to occur by chance in a clean text
of that length. An unambiguous insult therefore counts in a text of any length, while an ambiguous
word needs additional matches. Words that share a prefix with an insult but are common in clean
texts are allowlisted and add no evidence. Logistic regression converts the evidence to a score.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, count_if, desc, struct, xxhash64

from bonusgrid.llm.arrays import (
    list_array,
    run_start_mask,
    rechunk_arrays,
    rechunk_batches,
)
from bonusgrid.llm.deobfuscation import Deobfuscator, deobfuscate, train_character_model
from bonusgrid.llm.signatures import ShingleSets
from bonusgrid.llm.words import ALPHANUMERIC, TokenizedTexts
from bonusgrid.operators.placement import broadcast_if_small
from bonusgrid.operators.relational import keep_first
from bonusgrid.sources.workspace import stage

TRAINING_ROWS = 30_000
MAX_CANDIDATE_FEATURES = 4_096
MAX_ALLOWLIST_WORDS = 4_096
PREFIX_BYTES = range(3, 13)
MIN_TOXIC_TEXTS = 3
MIN_CLEAN_TEXTS = 2
FAMILY_WORDS = 5
# Minimum log-likelihood gain over the base rate, in nats, to select a feature. Marginal gain is
# measured on the texts that no other feature explains, total gain on all texts.
MIN_MARGINAL_GAIN = 8.0
MIN_TOTAL_GAIN = 12.0
THRESHOLD = 0.5

# The low bits of a feature hash store the prefix length, or this sentinel for a whole word.
_WHOLE_WORD = 15


class Lexicon(NamedTuple):
    """Feature hashes (`cues`), their per-word rates in clean text (`clean_rates`), smoothing terms
    for low support (`doubts`), and the hashes of allowlisted words (`harmless`)."""

    cues: np.ndarray
    clean_rates: np.ndarray
    doubts: np.ndarray
    harmless: np.ndarray

    def evidence(self, texts: pa.Array) -> np.ndarray:
        """Return `log1p` of the total surprisal of each text's matches, assuming it is clean."""
        tokens = TokenizedTexts(texts, ALPHANUMERIC)
        word, feature = _match_features(tokens, self.cues)
        not_allowlisted = ~np.isin(tokens.hashes[word], self.harmless)
        word = word[not_allowlisted]
        feature = feature[not_allowlisted]
        row = tokens.row[word]
        p_absent = (1 - self.doubts[feature]) * np.exp(
            -tokens.counts[row] * self.clean_rates[feature]
        )
        order = np.lexsort([-p_absent, tokens.hashes[word], row])
        distinct = order[run_start_mask(tokens.hashes[word[order]], row[order])]
        return np.log1p(
            np.bincount(row[distinct], -np.log1p(-p_absent[distinct]), len(texts))
        )


class ToxicityModel(NamedTuple):
    """The character model, the lexicon, and the coefficients that map evidence to log-odds."""

    surprise: np.ndarray
    lexicon: Lexicon
    intercept: float
    slope: float


def train_toxicity(
    docs: DataFrame, labels: DataFrame, training_rows: int = TRAINING_ROWS
) -> ToxicityModel:
    """Train the character model on every `text`, and the classifier on the labelled ones.

    `labels` has `doc_id` and `toxic` (0 or 1). At most `training_rows` labelled documents are
    sampled by a hash of their id. Labels with a null are ignored, and an id with conflicting labels
    counts as toxic. Near-duplicates count once. Without labels no features are learned, and nothing
    is classified as toxic.
    """
    char_model = train_character_model(docs)
    doc_labels = (
        labels.dropna(subset=["doc_id", "toxic"]).groupBy("doc_id").agg(_any_toxic())
    )
    sampled_labels = broadcast_if_small(
        doc_labels.orderBy(xxhash64("doc_id")).limit(training_rows)
    )
    train_df = stage(
        docs.select("doc_id", "text")
        .join(sampled_labels, "doc_id")
        .groupBy("text")
        .agg(_any_toxic())
        .select(deobfuscate(docs.sparkSession, char_model).alias("text"), "toxic")
    )
    lexicon = _learn_lexicon(train_df)

    @arrow_udf("double")
    def compute_evidence(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return (pa.array(lexicon.evidence(texts)) for texts in rechunk_arrays(batches))

    evidence_df = train_df.select(
        F.round(compute_evidence("text"), 2).alias("evidence"), "toxic"
    )
    histogram = evidence_df.groupBy("evidence", "toxic").count().toArrow()
    return ToxicityModel(
        char_model, lexicon, *_fit_logistic(*map(np.asarray, histogram.columns))
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add `score` (probability that the whole `text` is toxic) and `predicted` (1 if >= 0.5).

    A null or empty text has no evidence and gets the lowest score. Rows are scored independently,
    so ids may be null or duplicated. Existing `score` and `predicted` columns are overwritten, and
    all others pass through. Empty input produces empty output.
    """
    char_model_bc = docs.sparkSession.sparkContext.broadcast(model.surprise)
    _, lexicon, intercept, slope = model

    @arrow_udf("double")
    def score_texts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in map(Deobfuscator(char_model_bc.value), rechunk_arrays(batches)):
            yield pa.array(_logistic(intercept + slope * lexicon.evidence(texts)))

    scored = docs.withColumn("score", score_texts("text"))
    return scored.withColumn("predicted", (col("score") >= THRESHOLD).cast("int"))


def drop_toxic(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Filter out rows that `score_toxicity` classifies as toxic, leaving all columns unchanged."""
    scored = score_toxicity(docs.select(struct("*").alias("row"), "text"), model)
    return scored.filter("predicted = 0").select("row.*")


def _any_toxic() -> Column:
    return F.max(col("toxic").cast("int")).alias("toxic")


def _extract_features(tokens: TokenizedTexts) -> tuple[np.ndarray, np.ndarray]:
    """Return `(word indices, feature hashes)` for all words and their proper prefixes."""
    lengths = tokens.ends - tokens.starts
    eligible = np.arange(len(tokens))
    word_indices = [eligible]
    features = [tokens.hashes | np.uint64(_WHOLE_WORD)]
    for prefix_len in PREFIX_BYTES:
        eligible = eligible[lengths[eligible] > prefix_len]
        hashes = tokens.hash_bytes(
            tokens.starts[eligible], np.full(len(eligible), prefix_len)
        )
        word_indices.append(eligible)
        features.append(hashes & ~np.uint64(_WHOLE_WORD) | np.uint64(prefix_len))
    return np.concatenate(word_indices), np.concatenate(features).view(np.int64)


def _match_features(
    tokens: TokenizedTexts, vocabulary: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the word index and the `vocabulary` index of every feature match."""
    word_indices, features = _extract_features(tokens)
    vocab_idx = pc.index_in(features, pa.array(vocabulary)).fill_null(-1).to_numpy()
    return word_indices[vocab_idx >= 0], vocab_idx[vocab_idx >= 0]


def _candidate_features(train_df: DataFrame) -> np.ndarray:
    """Return the features with the largest excess of toxic over clean texts, longest first."""

    def count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rechunk_batches(batches, 1 << 20):
            tokens = TokenizedTexts(batch["text"], ALPHANUMERIC)
            word_indices, features = _extract_features(tokens)
            encoded, rows = (
                pa.array(features).dictionary_encode(),
                tokens.row[word_indices],
            )
            pairs = np.sort(
                encoded.indices.to_numpy().astype(np.int64) * len(batch) + rows
            )
            feature, row = np.divmod(pairs[run_start_mask(pairs)], len(batch))
            is_toxic = batch["toxic"].to_numpy()[row] > 0
            n_toxic, n_clean = (
                np.bincount(feature[mask], minlength=len(encoded.dictionary))
                for mask in (is_toxic, ~is_toxic)
            )
            yield pa.record_batch(
                {"cue": encoded.dictionary, "toxic": n_toxic, "clean": n_clean}
            )

    n_toxic, n_clean = F.sum("toxic"), F.sum("clean")
    candidates = (
        train_df.mapInArrow(count_features, "cue long, toxic long, clean long")
        .groupBy("cue")
        .agg(n_toxic.alias("toxic"), (n_toxic - n_clean).alias("lead"))
        .filter((col("toxic") >= MIN_TOXIC_TEXTS) & (col("lead") > 0))
    )
    features = (
        candidates.orderBy(desc("lead"), "cue")
        .limit(MAX_CANDIDATE_FEATURES)
        .toArrow()["cue"]
        .to_numpy()
    )
    return features[np.argsort(-(features & _WHOLE_WORD), kind="stable")]


def _learn_lexicon(train_df: DataFrame) -> Lexicon:
    candidates = _candidate_features(train_df)

    def featurize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rechunk_batches(batches):
            tokens = TokenizedTexts(batch["text"], ALPHANUMERIC)
            word, feature = _match_features(tokens, candidates)
            row, feature = np.divmod(
                np.unique(tokens.row[word] * MAX_CANDIDATE_FEATURES + feature),
                MAX_CANDIDATE_FEATURES,
            )
            matches = list_array(
                np.bincount(row, minlength=len(batch)), feature.astype(np.int16)
            )
            # Use the MinHash as a deduplication key, since near-duplicates usually share it.
            sets = ShingleSets(batch["text"], FAMILY_WORDS)
            minhash = np.zeros(len(batch), np.int64)
            minhash[sets.sizes > 0] = sets.shingles[run_start_mask(sets.row)].view(
                np.int64
            )
            columns = {"found": matches, "words": tokens.counts, "family": minhash}
            yield pa.record_batch(columns | {"toxic": batch["toxic"]})

    schema = "found array<short>, words long, family long, toxic int"
    featurized = train_df.mapInArrow(featurize, schema)
    deduped = keep_first(featurized, ["family", "toxic"], ["words", "found"]).toArrow()
    matches = deduped["found"].combine_chunks()
    is_toxic = deduped["toxic"].to_numpy() > 0
    row = pc.list_parent_indices(matches).to_numpy()
    feature = matches.flatten().to_numpy()
    selected = _select_features(row, feature, is_toxic)
    n_toxic, n_clean = (
        np.bincount(feature, mask[row])[selected] for mask in (is_toxic, ~is_toxic)
    )
    n_clean_words = max(deduped["words"].to_numpy()[~is_toxic].sum(), 1)
    features = candidates[selected]
    return Lexicon(
        features,
        n_clean / n_clean_words,
        1 / (n_toxic + 1) ** 2,
        _learn_allowlist(train_df, features),
    )


def _learn_allowlist(train_df: DataFrame, features: np.ndarray) -> np.ndarray:
    """Return the most frequent words that match a feature but occur in more clean than toxic texts.

    This runs after feature selection, because excluding these words earlier would inflate the
    precision of spurious features.
    """

    def extract_matched_words(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in rechunk_batches(batches):
            tokens = TokenizedTexts(batch["text"], ALPHANUMERIC)
            word, _ = _match_features(tokens, features)
            row, hashes = np.unique(
                [tokens.row[word], tokens.hashes[word].view(np.int64)], axis=1
            )
            yield pa.record_batch({"word": hashes, "toxic": batch["toxic"].take(row)})

    clean_words = (
        train_df.mapInArrow(extract_matched_words, "word long, toxic int")
        .groupBy("word")
        .agg(count_if(col("toxic") == 0).alias("clean"), F.sum("toxic").alias("toxic"))
        .filter((col("clean") >= MIN_CLEAN_TEXTS) & (col("clean") > col("toxic")))
    )
    allowlist = clean_words.orderBy(desc("clean"), "word").limit(MAX_ALLOWLIST_WORDS)
    return allowlist.toArrow()["word"].to_numpy().view(np.uint64)


def _select_features(
    row: np.ndarray, feature: np.ndarray, is_toxic: np.ndarray
) -> list[int]:
    """Greedily select features, given their occurrences as `(row, feature)` index pairs.

    The first phase selects features by total gain, skipping any whose toxic texts are nearly all
    covered by a stronger feature, such as a word covered by its stem. The second phase repeatedly
    adds the feature with the highest marginal gain on the toxic texts that are not yet covered.
    """

    def count_docs(row_mask: np.ndarray) -> np.ndarray:
        return np.bincount(feature, row_mask[row])

    def compute_gains(positives: np.ndarray) -> np.ndarray:
        base_rate = (positives.sum() + 0.5) / (positives.sum() + (~is_toxic).sum() + 1)
        true_pos = count_docs(positives)
        precision = (true_pos + 0.5) / (true_pos + false_pos + 1)
        gain = true_pos * np.log(precision / base_rate)
        gain += false_pos * np.log((1 - precision) / (1 - base_rate))
        return (
            gain
            * (precision > max(base_rate, THRESHOLD))
            * (true_pos >= MIN_TOXIC_TEXTS)
        )

    def matches_any(feature_indices: list[int]) -> np.ndarray:
        return (
            np.bincount(row[np.isin(feature, feature_indices)], minlength=len(is_toxic))
            > 0
        )

    false_pos = count_docs(~is_toxic)
    support = count_docs(is_toxic)
    gain, selected = compute_gains(is_toxic), []
    while gain.max(initial=0) >= MIN_TOTAL_GAIN:
        selected.append(gain.argmax())
        gain[count_docs(is_toxic & matches_any(selected[-1:])) >= 0.9 * support] = 0
    while (gain := compute_gains(is_toxic & ~matches_any(selected))).max(
        initial=0
    ) >= MIN_MARGINAL_GAIN:
        selected.append(gain.argmax())
    return selected


def _logistic(log_odds: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(log_odds / 2)) / 2


def _fit_logistic(
    evidence: np.ndarray, labels: np.ndarray, weights: np.ndarray
) -> list[float]:
    """Fit the intercept and slope by damped Newton steps, with a weak prior towards clean."""
    prior, l2_penalty = np.array([-2.0, 1.0]), 0.01
    inputs = np.column_stack([np.ones(len(weights)), evidence])
    coef = prior.copy()
    for _ in range(100):
        prob = _logistic(inputs @ coef)
        gradient = inputs.T @ (weights * (prob - labels)) + l2_penalty * (coef - prior)
        hessian = inputs.T * (
            weights * prob * (1 - prob)
        ) @ inputs + l2_penalty * np.eye(2)
        step = np.linalg.solve(hessian, gradient)
        coef -= step / max(1, np.linalg.norm(step))
    return coef.tolist()
