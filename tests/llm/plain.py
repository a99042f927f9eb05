"""Brute-force reference implementations of the operators in pure Python."""

import hashlib
import re
import string
from collections import defaultdict
from itertools import combinations

_TO_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def sha256(data: str | bytes) -> str:
    return hashlib.sha256(data.encode() if isinstance(data, str) else data).hexdigest()


def split_on_whitespace(text: str | None) -> list[str]:
    return re.findall(r"[^ \t-\r]+", text or "")


def alphanumeric_words(text: str | None) -> list[str]:
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(_TO_LOWER)
    )


def ngrams(words: list[str], n: int) -> list[tuple]:
    return [tuple(words[start : start + n]) for start in range(len(words) - n + 1)]


def shingles(text: str | None, shingle_size: int = 5) -> frozenset:
    words = split_on_whitespace((text or "").translate(_TO_LOWER))
    return frozenset(ngrams(words, min(shingle_size, len(words))) if words else ())


def connected_components(nodes, edges) -> dict:
    parent = {node: node for node in nodes}

    def find_root(node):
        while parent[node] != node:
            node = parent[node]
        return node

    for edge in edges:
        min_root, max_root = sorted(map(find_root, edge))
        parent[max_root] = min_root
    return {node: find_root(node) for node in parent}


def similar_pairs(
    rows: list[tuple], threshold_pct: int = 80, shingle_size: int = 5
) -> set[tuple]:
    shingle_sets = [
        (doc_id, shingles(text, shingle_size))
        for doc_id, text in rows
        if doc_id is not None
    ]
    return {
        (min(left_id, right_id), max(left_id, right_id))
        for (left_id, a), (right_id, b) in combinations(shingle_sets, 2)
        if (overlap := len(a & b))
        and 100 * overlap >= threshold_pct * (len(a) + len(b) - overlap)
    }


def duplicate_groups(
    rows: list[tuple], threshold_pct: int = 80, shingle_size: int = 5
) -> list[tuple]:
    component_ids = connected_components(
        [row[0] for row in rows], similar_pairs(rows, threshold_pct, shingle_size)
    )
    return [
        (doc_id, len(shingles(text, shingle_size)), component_ids[doc_id])
        for doc_id, text in rows
    ]


def remove_repeated_spans(rows: list[tuple], window_size: int = 20) -> list[tuple]:
    """Return each row's ID, word count, removed word positions and remaining text."""
    seen, results = set(), {}
    for row in sorted(set(rows), key=lambda row: (row[0] is None, row[0] or 0)):
        words, removed_positions = split_on_whitespace(row[1]), set()
        for start, ngram in enumerate(ngrams(words, window_size)):
            if ngram in seen:
                removed_positions.update(range(start, start + window_size))
            seen.add(ngram)
        deduplicated_text = " ".join(
            word for pos, word in enumerate(words) if pos not in removed_positions
        )
        results[row] = (
            row[0],
            len(words),
            tuple(sorted(removed_positions)),
            deduplicated_text,
        )
    return [results[row] for row in rows]


def contamination(
    rows: list[tuple], benchmark_items: list[tuple], window_size: int = 13
) -> list[tuple]:
    """Return each row's ID, word count, matched word positions, item IDs and contamination flag."""
    item_ids_by_ngram = defaultdict(set)
    for item_id, text in benchmark_items:
        if words := alphanumeric_words(text):
            for ngram in ngrams(words, min(window_size, len(words))):
                item_ids_by_ngram[ngram].add(item_id)
    ngram_sizes = set(map(len, item_ids_by_ngram))
    results = []
    for doc_id, text in rows:
        words = alphanumeric_words(text)
        matched_positions = set()
        matched_ids = set()
        for size in ngram_sizes:
            for start, ngram in enumerate(ngrams(words, size)):
                if ngram in item_ids_by_ngram:
                    matched_positions.update(range(start, start + size))
                    matched_ids |= item_ids_by_ngram[ngram] - {None}
        is_contaminated = bool(matched_positions) and 20 * len(
            matched_positions
        ) >= len(words)
        results.append(
            (
                doc_id,
                len(words),
                tuple(sorted(matched_positions)),
                tuple(sorted(matched_ids)),
                is_contaminated,
            )
        )
    return results
