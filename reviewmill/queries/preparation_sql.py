"""DuckDB SQL for preprocessing and updates. Incremental results are expressed as full recomputations."""

from reviewmill.queries.tables_sql import (
    IS_COMPLAINT,
    PROCESSED_STORE,
    STORE_AND_UPDATES,
    cleaned,
    with_review_dates,
    deduplicated,
    labeled,
    processed,
    with_history,
)

PROCESSED_REVIEWS = f"SELECT * FROM {PROCESSED_STORE}"

DEDUPLICATED_REVIEWS = f"SELECT * FROM {deduplicated('ingested_reviews')}"

CLEANED_REVIEW_TEXT = f"""
SELECT parent_asin, user_id, timestamp, cleaned_review_text, review_length_chars, review_word_count,
       review_datetime, review_date
FROM {cleaned("raw_reviews", "text")}
"""

PRODUCT_HISTORY = f"""
SELECT * FROM {with_history("(SELECT parent_asin AS product_id, user_id, timestamp, rating FROM raw_reviews)")}
"""

UPSERTED_STORE = f"""
SELECT now.*, CASE WHEN was.review_id IS NULL THEN 'inserted' WHEN now IS DISTINCT FROM was THEN 'updated'
                   ELSE 'unchanged' END AS change_type
FROM {deduplicated(STORE_AND_UPDATES)} now LEFT JOIN ({DEDUPLICATED_REVIEWS}) was ON now.review_id = was.review_id
"""

UPDATED_PROCESSED_REVIEWS = f"""
SELECT review_id, product_id, cleaned_review_text, rating, timestamp, helpful_votes, product_prior_review_count,
       product_prior_average_rating, review_id NOT IN (SELECT review_id FROM ingested_reviews) AS is_new
FROM {processed(STORE_AND_UPDATES)}
"""

REFRESHED_MONTHS = f"""
WITH touched AS (
    SELECT date_trunc('month', review_date)::DATE AS touched_month
    FROM {with_review_dates(STORE_AND_UPDATES)} SEMI JOIN review_updates USING (review_id)),
months AS (
    SELECT date_trunc('month', review_date)::DATE AS review_month, count(*) AS reviews,
           count(weak_label) AS labeled, count(*) FILTER ({IS_COMPLAINT}) AS complaints
    FROM {labeled(processed(STORE_AND_UPDATES))}
    GROUP BY review_month)
SELECT *, EXISTS (FROM touched WHERE touched_month IS NOT DISTINCT FROM review_month) AS rewritten FROM months
"""

LOAD_REPORT = """
SELECT loaded_at, count(*) AS delivered_rows, count(DISTINCT review_id) AS reviews,
       count(DISTINCT review_id) FILTER (known) AS known_reviews,
       count(DISTINCT review_id) FILTER (NOT known) AS new_reviews,
       count(*) FILTER (NOT known AND timestamp::HUGEINT * 1000 < epoch_us(loaded_at) - 168 * 3600000000) AS late_rows,
       count(*) - count(timestamp) AS undated_rows
FROM (SELECT *, review_id IN (SELECT review_id FROM ingested_reviews)
                OR loaded_at > min(loaded_at) OVER (PARTITION BY review_id) AS known
      FROM review_updates)
GROUP BY loaded_at
"""
