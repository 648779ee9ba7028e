"""DuckDB SQL for training sets and their features."""

from reviewmill.queries.ingestion_sql import INGESTED_REVIEWS
from reviewmill.queries.tables_sql import (
    LABELED_STORE,
    LOWERCASE_TEXT,
    PROCESSED_STORE,
    STORE_AND_UPDATES,
    cleaned,
    labeled,
    processed,
)

TRAINING_SET = f"""
SELECT * FROM {LABELED_STORE} ANTI JOIN human_labels USING (review_id) WHERE weak_label_status = 'LABELED'
"""

TRAINING_SET_FROM_RAW = f"""
WITH delivered AS MATERIALIZED ({INGESTED_REVIEWS})
SELECT review_id, product_id, cleaned_review_text, rating, review_date, review_word_count,
       product_prior_review_count, product_prior_average_rating, weak_label
FROM {labeled(processed("delivered"))} ANTI JOIN human_labels USING (review_id)
WHERE weak_label_status = 'LABELED'
"""

TRAINING_CLASS_COUNTS = f"""
WITH reviews AS {LABELED_STORE},
classes AS (
    SELECT weak_label, count(*) AS candidates,
           count(*) FILTER (review_id IN (SELECT review_id FROM human_labels)) AS removed
    FROM reviews WHERE weak_label_status = 'LABELED' GROUP BY weak_label)
SELECT *, candidates - removed AS training_rows,
       training_rows / nullif(sum(candidates - removed) OVER (), 0) AS training_share,
       (SELECT count(*) FROM reviews) AS total_reviews,
       (SELECT count(DISTINCT review_id) FROM human_labels) AS evaluation_ids
FROM classes
"""

TRAINING_LEAKS = """
SELECT review_id, weak_label, count(*) AS evaluation_rows, count(DISTINCT sheet_id) AS sheets,
       min(sheet_id) AS first_sheet_id
FROM training_reviews JOIN human_labels USING (review_id)
GROUP BY review_id, weak_label
"""

BALANCED_CLASS_WEIGHTS = """
SELECT *, class_rows / sum(class_rows) OVER () AS share, avg(class_rows) OVER () / class_rows AS weight
FROM (SELECT weak_label, count(*) AS class_rows FROM training_reviews GROUP BY weak_label)
"""


def _term_counts(documents: str) -> str:
    return rf"""(
        SELECT review_id, term, count(*)::INT AS term_count
        FROM (SELECT review_id, unnest(regexp_extract_all({LOWERCASE_TEXT}, '[\pL\pN_]{{2,}}')) AS term FROM {documents})
        GROUP BY review_id, term)"""


TFIDF_VOCABULARY = f"""
SELECT term, count(*) AS document_count, sum(term_count)::BIGINT AS occurrences,
       ln((1 + (SELECT count(*) FROM training_reviews)) / (1 + count(*))) + 1 AS idf
FROM {_term_counts("training_reviews")}
GROUP BY term
"""


def _tfidf_vectors(documents: str) -> str:
    return f"""
    SELECT review_id, term, term_count,
           term_count * idf / sqrt(sum((term_count * idf) ^ 2) OVER (PARTITION BY review_id)) AS weight
    FROM {_term_counts(documents)} JOIN ({TFIDF_VOCABULARY}) USING (term)"""


TRAINING_VECTORS = _tfidf_vectors("training_reviews")

STORE_VECTORS = _tfidf_vectors(PROCESSED_STORE)

_CONTENT_STRUCT = "(product_id, review_title, review_text, rating, timestamp, helpful_votes, verified_purchase) AS content"

TRAINING_SET_CHANGES = f"""
WITH was AS (SELECT *, {_CONTENT_STRUCT} FROM {LABELED_STORE} WHERE weak_label_status = 'LABELED'),
now AS (
    SELECT *, {_CONTENT_STRUCT} FROM {labeled(processed(STORE_AND_UPDATES))} ANTI JOIN human_labels USING (review_id)
    WHERE weak_label_status = 'LABELED')
SELECT review_id,
       CASE WHEN was.review_id IS NULL THEN 'added'
            WHEN was.review_id IN (SELECT review_id FROM human_labels) THEN 'held_out'
            WHEN now.review_id IS NULL THEN 'dropped'
            WHEN was.content IS DISTINCT FROM now.content THEN 'revised' ELSE 'kept' END AS change_type,
       was.weak_label AS old_label, now.weak_label AS new_label,
       was.product_prior_review_count AS old_prior_count, now.product_prior_review_count AS new_prior_count
FROM was FULL JOIN now USING (review_id)
"""

INPUT_DRIFT = f"""
WITH known AS (SELECT term, occurrences / sum(occurrences) OVER () AS q FROM ({TFIDF_VOCABULARY})),
loads AS (SELECT DISTINCT loaded_at FROM review_updates),
texts AS MATERIALIZED (
    SELECT row_number() OVER () AS review_id, loaded_at, cleaned_review_text FROM {cleaned("review_updates")}),
used AS (FROM texts JOIN {_term_counts("texts")} USING (review_id)),
counts AS (
    SELECT loaded_at, term, sum(term_count) AS n, n / sum(n) OVER (PARTITION BY loaded_at) AS p
    FROM used GROUP BY loaded_at, term),
shares AS (
    SELECT *, (coalesce(p, 0) + coalesce(q, 0)) / 2 AS m
    FROM counts FULL JOIN (FROM loads, known) USING (loaded_at, term))
SELECT loaded_at, (SELECT count(*) FROM texts t WHERE t.loaded_at = loads.loaded_at) AS texts,
       (SELECT count(*) FROM texts t WHERE t.loaded_at = loads.loaded_at
        AND review_id NOT IN (SELECT review_id FROM used JOIN known USING (term))) AS unknown_texts,
       coalesce(sum(n), 0)::BIGINT AS tokens, coalesce(sum(n) FILTER (q IS NULL), 0)::BIGINT AS unknown_tokens,
       count(n) FILTER (q IS NULL) AS unknown_terms, (sum(p * log2(p / m)) + sum(q * log2(q / m))) / 2 AS divergence
FROM loads LEFT JOIN shares USING (loaded_at) GROUP BY loaded_at
"""
