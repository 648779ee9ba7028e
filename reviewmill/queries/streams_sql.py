"""DuckDB SQL for the expected streaming output after all input has been processed."""

from reviewmill.queries.tables_sql import OUTCOME, cleaned, deduplicated, labeled

LABELED_UPDATES = f"""
SELECT review_id, product_id, rating, loaded_at, cleaned_review_text, review_date, review_word_count, weak_label,
       weak_label_status
FROM {labeled(cleaned("review_updates"))}
"""

BEST_REVIEWS = f"""
SELECT *
FROM {deduplicated("ingested_reviews")}
JOIN (SELECT review_id, count(*) AS copies_seen FROM ingested_reviews GROUP BY review_id) USING (review_id)
"""

DAILY_LABEL_COUNTS = f"""
SELECT review_date, {OUTCOME} AS outcome, count(DISTINCT review_id) AS reviews
FROM {labeled(cleaned("ingested_reviews"))}
WHERE review_date IS NOT NULL
GROUP BY review_date, outcome
"""

PRODUCT_RATINGS = """
SELECT parent_asin AS product_id, count(*) AS review_count, count(rating) AS rated_count,
       avg(rating) AS average_rating, min(timestamp) AS first_timestamp, max(timestamp) AS last_timestamp
FROM raw_reviews
WHERE parent_asin IS NOT NULL
GROUP BY parent_asin
"""

SHEET_AGREEMENT = """
SELECT weak_label, count(*) AS total, count(*) FILTER (weak_label = human_label) AS correct,
       correct / total AS precision
FROM (SELECT DISTINCT sheet_id, annotation_id, review_id, weak_label, human_label
      FROM human_labels JOIN sheet_metadata USING (sheet_id, annotation_id, review_id)
      WHERE weak_label_status = 'LABELED' AND weak_label IS NOT NULL)
GROUP BY weak_label
"""
