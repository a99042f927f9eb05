"""Brute-force DuckDB versions of the corpus queries expressible in SQL. For small tables only."""

from string import ascii_lowercase, ascii_uppercase

_LOWERCASE_TEXT = (
    f"translate(coalesce(text, ''), '{ascii_uppercase}', '{ascii_lowercase}')"
)
_WHITESPACE_DELIMITED_WORD = r"'[^\x20\x09-\x0D]+'"
_ALPHANUMERIC_WORD = r"'[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'"

# Label each node with the smallest reachable node. `links` must contain edges in both directions.
_CONNECTED_COMPONENTS_CTE = """
reached(node, other) AS (
    SELECT node, other FROM links
    UNION
    SELECT links.node, reached.other FROM links JOIN reached ON reached.node = links.other
    WHERE reached.other < links.node
),
components AS (SELECT node, least(node, min(other)) AS component_id FROM reached GROUP BY node)
"""

BENCHMARK_OVERLAP = f"""
WITH items AS (
    SELECT item_id, regexp_extract_all({_LOWERCASE_TEXT}, {_ALPHANUMERIC_WORD}) AS words,
           least(len(words), 13) AS span
    FROM benchmark WHERE span > 0
),
texts AS (
    SELECT doc_id, regexp_extract_all({_LOWERCASE_TEXT}, {_ALPHANUMERIC_WORD}) AS words
    FROM documents
),
item_windows AS (
    SELECT item_id,
           unnest([words[i + 1:i + span] FOR i IN range(len(words) - span + 1)]) AS passage
    FROM items
),
text_windows AS (
    SELECT doc_id, unnest(range(len(words) - span + 1)) AS start,
           unnest([words[i + 1:i + span] FOR i IN range(len(words) - span + 1)]) AS passage
    FROM texts JOIN (SELECT DISTINCT span FROM items) ON span <= len(words)
),
hits AS (
    SELECT doc_id, item_id::VARCHAR AS item, unnest(range(start, start + len(passage))) AS word
    FROM text_windows JOIN item_windows USING (passage)
),
totals AS (
    SELECT doc_id, count(DISTINCT word) AS hit, count(DISTINCT item) AS met,
           string_agg(DISTINCT item, ',' ORDER BY item) AS listed
    FROM hits GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, coalesce(hit, 0) AS n_hit, coalesce(met, 0) AS n_items,
       sha256(coalesce(listed, '')) AS items_sha256,
       n_hit > 0 AND 20 * n_hit >= n_words AS contaminated
FROM texts LEFT JOIN totals USING (doc_id)
"""

DOCUMENTS_WITHOUT_REPEATS = f"""
WITH texts AS (
    SELECT doc_id, regexp_extract_all(coalesce(text, ''), {_WHITESPACE_DELIMITED_WORD}) AS words FROM documents
),
numbered AS (
    SELECT doc_id, unnest(range(len(words))) AS start, unnest(words) AS word,
           unnest([words[i + 1:i + 20] FOR i IN range(len(words))]) AS passage
    FROM texts
),
judged AS (
    SELECT doc_id, start, word, len(passage) = 20
           AND row_number() OVER (PARTITION BY passage ORDER BY doc_id, start) > 1 AS repeats
    FROM numbered
),
covered AS (
    SELECT *, bool_or(repeats) OVER (PARTITION BY doc_id ORDER BY start ROWS 19 PRECEDING) AS gone
    FROM judged
)
SELECT doc_id, count(word) AS n_words, count(*) FILTER (gone) AS n_removed,
       sha256(coalesce(string_agg(word, ' ' ORDER BY start) FILTER (NOT gone), '')) AS kept_sha256
FROM documents LEFT JOIN covered USING (doc_id)
GROUP BY doc_id
"""

VECTOR_DUPLICATE_GROUPS = f"""
WITH RECURSIVE usable AS (
    SELECT vec_id, label, embedding::DOUBLE[] AS numbers,
           sqrt(list_sum([x * x FOR x IN embedding::DOUBLE[]])) AS norm
    FROM embeddings
    WHERE list_bool_and([coalesce(isfinite(x), false) FOR x IN embedding]) AND norm > 0
),
links AS (
    SELECT one.vec_id AS node, two.vec_id AS other
    FROM usable AS one JOIN usable AS two
      ON one.label = two.label AND len(one.numbers) = len(two.numbers)
    WHERE one.vec_id != two.vec_id
      AND list_dot_product(one.numbers, two.numbers) / (one.norm * two.norm) >= 0.98
),
{_CONNECTED_COMPONENTS_CTE}
SELECT vec_id, (SELECT count(*) FROM links WHERE links.node = vec_id) AS n_links,
       coalesce(component_id, vec_id) AS component_id,
       coalesce(component_id, vec_id) = vec_id AS kept
FROM embeddings LEFT JOIN components ON node = vec_id
"""

NEAR_DUPLICATE_GROUPS = f"""
WITH RECURSIVE texts AS (
    SELECT doc_id, regexp_extract_all({_LOWERCASE_TEXT}, {_WHITESPACE_DELIMITED_WORD}) AS words,
           greatest(len(words) - 4, least(len(words), 1)) AS starts
    FROM documents
),
shingles AS (
    SELECT DISTINCT doc_id, unnest([words[i + 1:i + 5] FOR i IN range(starts)]) AS shingle
    FROM texts
),
sized AS (SELECT *, count(*) OVER (PARTITION BY doc_id) AS size FROM shingles),
links AS (
    SELECT one.doc_id AS node, two.doc_id AS other
    FROM sized AS one JOIN sized AS two USING (shingle)
    GROUP BY one.doc_id, two.doc_id, one.size, two.size
    HAVING 100 * count(*) >= 80 * (one.size + two.size - count(*))
),
{_CONNECTED_COMPONENTS_CTE}
SELECT doc_id,
       (SELECT count(*) FROM shingles WHERE shingles.doc_id = documents.doc_id) AS n_shingles,
       coalesce(component_id, doc_id) AS component_id
FROM documents LEFT JOIN components ON node = doc_id
"""
