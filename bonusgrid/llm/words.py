"""Vectorized tokenization of text batches: word offsets, hashes, k-grams and winnowing."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from bonusgrid.llm.arrays import (
    to_byte_strings,
    mix64,
    counts_to_offsets,
    ragged_indices,
)

_LOW_BYTES = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
_GRAM_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_OFFSET_BITS = np.uint64(0xFFFF)


class TokenizerConfig(NamedTuple):
    """The ASCII word separators, which must include the space, and whether to fold ASCII case."""

    separators: bytes
    fold_case: bool


WHITESPACE = b" \t\n\v\f\r"
VERBATIM = TokenizerConfig(WHITESPACE, fold_case=False)
CASELESS = TokenizerConfig(WHITESPACE, fold_case=True)
ALPHANUMERIC = TokenizerConfig(
    bytes(c for c in range(128) if not chr(c).isalnum()), fold_case=True
)


class TokenizedTexts:
    """The words in a batch of texts, indexed consecutively across the batch.

    Word `i` is `data[starts[i]:ends[i]]` and is word `position[i]` of text `row[i]`. Text `r` has
    `counts[r]` words, starting at index `first[r]`. A null text has no words.
    """

    def __init__(self, texts: pa.Array, config: TokenizerConfig):
        encoded_texts = to_byte_strings(texts)
        # Pad the buffer so that an 8-byte read from any offset in a word stays in bounds.
        data = b" ".join([b"", *encoded_texts, b" " * 8])
        self.data = data.lower() if config.fold_case else data
        self.text_starts = 1 + counts_to_offsets(
            [len(text) + 1 for text in encoded_texts]
        )
        word_byte_table = bytes(byte not in config.separators for byte in range(256))
        in_word = np.frombuffer(data.translate(word_byte_table), bool)
        boundaries = np.flatnonzero(in_word[1:] != in_word[:-1])
        self.starts = boundaries[0::2] + 1
        self.ends = boundaries[1::2] + 1
        self.first = np.searchsorted(self.starts, self.text_starts)
        self.counts = np.diff(self.first)
        self.row, self.position = ragged_indices(self.counts)
        self.hashes = self.hash_bytes(self.starts, self.ends - self.starts)

    def __len__(self) -> int:
        return len(self.starts)

    def hash_bytes(self, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Return a 64-bit hash of each of the given byte ranges of `data`."""
        uint64_view = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=(1,))

        def read_block(offsets: np.ndarray, remaining: np.ndarray) -> np.ndarray:
            return uint64_view[offsets] & _LOW_BYTES[np.minimum(remaining, 8)]

        hashes = mix64(read_block(starts, lengths)) + lengths.astype(np.uint64)
        long_words = np.flatnonzero(lengths > 8)
        parent_idx, block_idx = ragged_indices((lengths[long_words] - 1) // 8)
        word_idx = long_words[parent_idx]
        offset = 8 * (block_idx + 1)
        tail_blocks = read_block(starts[word_idx] + offset, lengths[word_idx] - offset)
        np.add.at(hashes, word_idx, mix64(tail_blocks + mix64(offset)))
        return mix64(hashes)

    def window_starts(self, length: int) -> np.ndarray:
        """Return the start index of every window of `length` words that fits within one text."""
        return np.flatnonzero(self.position + length <= self.counts[self.row])

    def grams(self, length: int) -> np.ndarray:
        """Hash the `length` words starting at each word. Results are valid at `window_starts`."""
        hashes = self.hashes.copy()
        for offset in range(1, length):
            hashes *= _GRAM_MULTIPLIER
            hashes[:-offset] += self.hashes[offset:]
        return mix64(hashes)

    def winnow(
        self, gram_size: int, window_size: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each window's start index, and the start index and hash of its minimum k-gram.

        Implements winnowing (Schleimer, Wilkerson and Aiken, 2003). The selection depends only on
        the words in the window, so identical windows select the same k-gram at any position.
        """
        grams = self.grams(gram_size)
        # Pack the offset into the low bits, so one minimum finds both the k-gram and its position.
        ranks = grams & ~_OFFSET_BITS
        minima = ranks.copy()
        for offset in range(1, window_size - gram_size + 1):
            np.minimum(
                minima[:-offset],
                ranks[offset:] + np.uint64(offset),
                out=minima[:-offset],
            )
        windows = self.window_starts(window_size)
        anchors = windows + (minima[windows] & _OFFSET_BITS).astype(np.int64)
        return windows, anchors, grams[anchors]

    def around(
        self, indices: np.ndarray, before: int, after: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return `[i - before, i + after)` for each word index `i`, clipped to its text."""
        row = self.row[indices]
        start, stop = self.first[row], self.first[row + 1]
        return np.maximum(indices - before, start), np.minimum(indices + after, stop)

    def strings(self, indices: np.ndarray) -> pa.Array:
        """Return the words at the given indices as strings."""
        bounds = zip(
            self.starts[indices].tolist(), self.ends[indices].tolist(), strict=True
        )
        return pa.array([self.data[start:end] for start, end in bounds], pa.string())
