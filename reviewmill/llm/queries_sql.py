"""Naive DuckDB reference SQL for the ``queries`` results that don't depend on a fitted model."""

_WORDS_SQL = r"""regexp_extract_all(
    translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+')"""

NEAR_DUPLICATE_GROUPS = f"""
WITH RECURSIVE words AS (SELECT doc_id, {_WORDS_SQL} AS w FROM documents),
sets AS (
    SELECT doc_id, list_distinct(list_transform(
        range(1, greatest(len(w) - 4, sign(len(w))) + 1), lambda i: array_to_string(w[i:i + 4], ' '))) AS shingles
    FROM words),
held AS (SELECT doc_id, len(shingles) AS size, unnest(shingles) AS shingle FROM sets),
links AS (
    SELECT a.doc_id AS source, b.doc_id AS target FROM held a JOIN held b USING (shingle)
    GROUP BY a.doc_id, b.doc_id, a.size, b.size HAVING 100 * count(*) >= 75 * (a.size + b.size - count(*))),
reached AS (
    SELECT doc_id, doc_id AS other FROM documents
    UNION SELECT doc_id, target FROM reached JOIN links ON other = source)
SELECT doc_id, len(shingles) AS n_shingles, component_id, doc_id = component_id AS kept
FROM sets JOIN (SELECT doc_id, min(other) AS component_id FROM reached GROUP BY doc_id) USING (doc_id)
"""
