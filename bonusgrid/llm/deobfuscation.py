"""Text deobfuscation with a noisy-channel model.

Each span that looks obfuscated (`1d10t`, `s t u p i d`, `looooser`) is expanded into a lattice in
which a character can be kept, replaced by a letter it resembles, or deleted, each at a cost. Viterbi
decoding finds the path that minimises these channel costs plus the surprisal under a character
language model trained on the corpus. Outside these spans, the only path is the text itself.
"""

import re
import statistics
import string
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from bonusgrid.llm.arrays import (
    to_byte_strings,
    counts_to_offsets,
    ragged_indices,
    rechunk_arrays,
)

# Maps each character to the letters it commonly replaces. An asterisk masks a vowel.
HOMOGLYPHS = {
    "0": "o",
    "1": "il",
    "2": "z",
    "3": "e",
    "4": "a",
    "5": "s",
    "6": "gb",
    "7": "t",
    "8": "b",
    "9": "g",
    "@": "a",
    "$": "s",
    "!": "i",
    "|": "il",
    "+": "t",
    "*": "aeiou",
}
# Treated as ordinary punctuation unless the word continues after them.
PUNCTUATION = "!*"
SEPARATORS = " ._-*"
# Channel costs and the beam pruning threshold, in nats.
SUBSTITUTION_COST = 1.0
DELETION_COST = 0.5
WIDE_DELETION_COST = 3.0
LITERAL_COST = 8.0
BEAM_THRESHOLD = 25.0

NGRAM_ORDER = 4
SMOOTHING = 20.0
UNSEEN_SHARE = 0.05
SPAN_CACHE_SIZE = 100_000

# Model vocabulary: the word boundary, a-z, and one symbol for all non-ASCII characters.
_GAP, _NON_ASCII, _SYMBOLS = 0, 27, 28
_BYTE_TO_SYMBOL = bytes(
    _NON_ASCII if code > 127 else string.ascii_lowercase.find(chr(code).lower()) + 1
    for code in range(256)
)
_CONTINUATION_BYTES = bytes(range(0x80, 0xC0))
_NUM_CONTEXTS = _SYMBOLS ** (NGRAM_ORDER - 1)


def _byte_class(chars: str, non_ascii: bool = False) -> bytes:
    return bytes(chr(code) in chars if code < 128 else non_ascii for code in range(256))


_IS_LETTER = _byte_class(string.ascii_letters, non_ascii=True)
_IS_HOMOGLYPH = _byte_class("".join(HOMOGLYPHS))
_IS_PUNCTUATION = _byte_class(PUNCTUATION)
_IS_SEPARATOR = _byte_class(SEPARATORS)
_IS_WHITESPACE = _byte_class(string.whitespace)
_SINGLE_CHAR = (
    rf"(?:[^\W_]|[{re.escape(''.join(c for c in HOMOGLYPHS if c not in SEPARATORS))}])"
)
_SEPARATOR_RUN = re.compile(
    rf"(?<![^\W_]{_SINGLE_CHAR})(?<={_SINGLE_CHAR})[{re.escape(SEPARATORS)}]+(?={_SINGLE_CHAR}(?![^\W_]))"
)
_REPEATED_CHAR = re.compile(r"(.)\1{2,}")


def train_character_model(docs: DataFrame) -> np.ndarray:
    """Train a character n-gram model on the `text` column of `docs`.

    Returns the surprisal, in nats, of each symbol given each context. Each task accumulates counts
    in a fixed-size table, and each n-gram order is interpolated with the next lower order. Null
    texts are treated as empty, and an empty corpus produces a uniform distribution.
    """

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(_SYMBOLS**NGRAM_ORDER, np.int64)
        for texts in rechunk_arrays((batch["text"] for batch in batches), 1 << 20):
            data = b" ".join([b"", *to_byte_strings(texts), b""])
            symbols = np.frombuffer(
                data.translate(_BYTE_TO_SYMBOL, _CONTINUATION_BYTES), np.uint8
            )
            ngrams = symbols.astype(np.int32)
            in_word = np.ones(len(symbols), bool)
            # Contexts do not cross word boundaries.
            for lag in range(1, NGRAM_ORDER):
                in_word[lag:] &= symbols[:-lag] != _GAP
                ngrams[lag:] += (symbols[:-lag] * in_word[lag:]) * np.int32(
                    _SYMBOLS**lag
                )
            counts += np.bincount(ngrams, minlength=len(counts))
        counts[_GAP] = 0
        observed_ngrams = np.flatnonzero(counts)
        yield pa.record_batch(
            {"gram": observed_ngrams, "count": counts[observed_ngrams]}
        )

    partial_counts = docs.select("text").mapInArrow(
        count_ngrams, "gram long, count long"
    )
    totals = partial_counts.groupBy("gram").agg(F.sum("count").alias("count")).toArrow()
    counts = np.zeros(_SYMBOLS**NGRAM_ORDER)
    counts[totals["gram"].to_numpy()] = totals["count"].to_numpy()
    probs = np.full(_SYMBOLS, 1 / _SYMBOLS)
    for order in range(1, NGRAM_ORDER + 1):
        order_counts = counts.reshape(-1, *[_SYMBOLS] * order).sum(axis=0)
        smoothed = (order_counts + SMOOTHING * probs) / (
            order_counts.sum(axis=-1, keepdims=True) + SMOOTHING
        )
        probs = (1 - UNSEEN_SHARE) * smoothed + UNSEEN_SHARE * probs
    return -np.log(probs).astype(np.float32).ravel()


def deobfuscate(
    spark: SparkSession, surprisal: np.ndarray, text_col: str = "text"
) -> Column:
    """Lowercase `text_col` and restore its obfuscated words. Nulls become empty strings."""
    surprisal_bc = spark.sparkContext.broadcast(surprisal)

    @arrow_udf("string")
    def restore(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        yield from map(Deobfuscator(surprisal_bc.value), rechunk_arrays(batches))

    return restore(text_col)


class Deobfuscator:
    """Decodes suspicious text spans using a character language model."""

    def __init__(self, surprisal: np.ndarray):
        self._surprise = memoryview(surprisal)
        self._known: dict[str, str] = {}

    def __call__(self, texts: pa.Array) -> pa.Array:
        lowercased = pc.utf8_lower(texts).fill_null("").to_pylist()
        joined_text = "\n".join(["", *lowercased, ""])
        text_offsets = 1 + counts_to_offsets([len(text) + 1 for text in lowercased])
        starts, stops = _find_suspicious_spans(joined_text)
        span_offsets = np.searchsorted(starts, text_offsets)
        for row in np.flatnonzero(np.diff(span_offsets)).tolist():
            cursor = text_offsets[row]
            pieces = []
            row_spans = slice(span_offsets[row], span_offsets[row + 1])
            for start, stop in zip(
                starts[row_spans].tolist(), stops[row_spans].tolist(), strict=True
            ):
                pieces += [
                    joined_text[cursor:start],
                    self._remembered(joined_text[start:stop]),
                ]
                cursor = stop
            lowercased[row] = "".join(
                [*pieces, joined_text[cursor : text_offsets[row + 1] - 1]]
            )
        return pa.array(lowercased, pa.string())

    def decode(self, span: str) -> str:
        """Return the lowest-cost Viterbi decoding of `span`, using n-gram contexts as states."""
        surprisal = self._surprise
        beam = {_GAP: (0.0, None)}
        for candidates in [*build_lattice(span), [("", 0.0, _GAP)]]:
            next_beam = {}
            max_cost = min(cost for cost, _ in beam.values()) + BEAM_THRESHOLD
            for context, (cost, path) in beam.items():
                for letter, channel_cost, symbol in (
                    candidates if cost <= max_cost else ()
                ):
                    total_cost, state = cost + channel_cost, context
                    if symbol is not None and (ngram := context * _SYMBOLS + symbol):
                        total_cost += surprisal[ngram]
                        state = ngram % _NUM_CONTEXTS if symbol != _GAP else _GAP
                    if state not in next_beam or total_cost < next_beam[state][0]:
                        next_beam[state] = (total_cost, (letter, path))
            beam = next_beam
        letters, path = [], beam[_GAP][1]
        while path:
            letter, path = path
            letters.append(letter)
        return "".join(reversed(letters))

    def _remembered(self, span: str) -> str:
        if span in self._known:
            return self._known[span]
        decoded = self.decode(span)
        if len(span) <= 64 and len(self._known) < SPAN_CACHE_SIZE:
            self._known[span] = decoded
        return decoded


def build_lattice(span: str) -> Iterator[list[tuple[str, float, int | None]]]:
    """Yield each character's candidates as (output text, channel cost, model symbol) tuples.

    A separator run inside a spaced-out word is kept or deleted as a unit.
    """
    separator_runs = dict(_find_separator_runs(span))
    repeat_indices = {
        i
        for run in _REPEATED_CHAR.finditer(span)
        for i in range(run.start() + 1, run.end())
    }
    skip_until = 0
    for index, char in enumerate(span):
        if index in separator_runs:
            run, keep_cost, delete_cost = separator_runs[index]
            skip_until = index + len(run)
            yield [(run, keep_cost, _GAP), ("", delete_cost, None)]
        if index < skip_until:
            continue
        ends_word = char in PUNCTUATION and not span[index + 1 : index + 2].isalnum()
        substitutes = "" if ends_word else HOMOGLYPHS.get(char, "")
        candidates = [
            (
                char,
                LITERAL_COST * bool(substitutes),
                _BYTE_TO_SYMBOL[min(ord(char), 255)],
            )
        ]
        candidates += [
            (letter, SUBSTITUTION_COST, _BYTE_TO_SYMBOL[ord(letter)])
            for letter in substitutes
        ]
        if index in repeat_indices and (substitutes or char.isalpha()):
            candidates.append(("", DELETION_COST, None))
        yield candidates


def _find_separator_runs(span: str) -> Iterator[tuple[int, tuple[str, float, float]]]:
    """Yield (position, (run, keep cost, delete cost)) for each separator run that may be inside
    a word."""
    runs = {match.start(): match[0] for match in _SEPARATOR_RUN.finditer(span)}
    # One multi-character run does not indicate a spaced-out word. An asterisk in it may mask a vowel.
    if not runs or (len(runs) == 1 and len(*runs.values()) > 1):
        return
    # A spaced-out word uses one kind of separator, ignoring spaces. Any other is a word boundary.
    separator_sets = {index: frozenset(run) - {" "} for index, run in runs.items()}
    dominant_set = statistics.mode(separator_sets.values())
    runs = {
        index: run
        for index, run in runs.items()
        if separator_sets[index] == dominant_set
    }
    dominant_width = statistics.mode(map(len, runs.values()))
    for index, run in runs.items():
        # A wider-than-usual run is more likely to be a word boundary.
        if len(run) > dominant_width:
            yield index, (run, 0.0, WIDE_DELETION_COST)
        else:
            yield index, (run, LITERAL_COST * bool(dominant_set), DELETION_COST)


def _find_suspicious_spans(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Return start and end offsets of spans that mix letters and homoglyphs, repeat a letter three
    times, or space out three or more single characters. `text` must start and end with a newline.
    """
    code_points = np.frombuffer(text.encode("utf-32-le"), np.uint32)
    clipped_bytes = np.minimum(code_points, 255).astype(np.uint8).tobytes()
    is_letter, is_homoglyph, is_punctuation, is_separator, is_whitespace = (
        np.frombuffer(clipped_bytes.translate(table), bool)
        for table in (
            _IS_LETTER,
            _IS_HOMOGLYPH,
            _IS_PUNCTUATION,
            _IS_SEPARATOR,
            _IS_WHITESPACE,
        )
    )
    continues_word = ~is_punctuation | np.roll(is_homoglyph & ~is_punctuation, -1)
    is_mixed = is_homoglyph & (
        np.roll(is_letter, -1) | np.roll(is_letter, 1) & continues_word
    )
    is_repeated = code_points == np.roll(code_points, 1)
    is_tripled = is_letter & is_repeated & np.roll(is_repeated, 1)
    is_word_char = (is_letter | is_homoglyph) & ~is_separator
    is_single_char = (
        is_word_char
        & ~np.roll(is_word_char, 1)
        & ~np.roll(is_word_char & ~is_punctuation, -1)
    )
    is_spaced_out = _spaced_out_mask(is_separator, is_single_char)
    boundaries = np.flatnonzero(is_whitespace & ~is_spaced_out)
    word_idx = np.unique(
        np.searchsorted(
            boundaries, np.flatnonzero(is_mixed | is_tripled | is_spaced_out)
        )
    )
    return boundaries[word_idx - 1] + 1, boundaries[word_idx]


def _spaced_out_mask(
    is_separator: np.ndarray, is_single_char: np.ndarray
) -> np.ndarray:
    """Return a mask of the separator runs, of any length, between three or more single characters."""
    starts, stops = (
        np.flatnonzero(is_separator != np.roll(is_separator, 1)).reshape(-1, 2).T
    )
    between_single_chars = is_single_char[starts - 1] & is_single_char[stops]
    starts = starts[between_single_chars]
    stops = stops[between_single_chars]
    follows_previous = starts == np.roll(stops, 1) + 1
    run_idx, offset = ragged_indices(
        (stops - starts) * (follows_previous | np.roll(follows_previous, -1))
    )
    is_spaced_out = np.zeros(len(is_separator), bool)
    is_spaced_out[starts[run_idx] + offset] = True
    return is_spaced_out
