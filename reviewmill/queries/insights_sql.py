"""DuckDB SQL for the reports on products, sellers and categories."""

from reviewmill.queries.ingestion_sql import CANONICAL_REVIEWS
from reviewmill.queries.tables_sql import (
    IS_COMPLAINT,
    LABELED_STORE,
    OUTCOME,
    labeled,
    processed,
)

_COMPLAINT_COUNT = f"count(*) FILTER ({IS_COMPLAINT})"
_TOP_COMPLAINT = (
    f"first(weak_label ORDER BY label_reviews DESC, weak_label) FILTER ({IS_COMPLAINT})"
)
_REVIEWS_WITH_MONTH = f"""(
    SELECT *, date_trunc('month', review_date)::DATE AS review_month
    FROM {LABELED_STORE} WHERE review_date IS NOT NULL)"""

PRODUCT_COMPLAINT_PROFILE = f"""
SELECT product_id, count(*) AS reviews, {_COMPLAINT_COUNT} AS complaints,
       count(*) FILTER (weak_label = 'NO_COMPLAINT') AS no_complaint,
       count(*) FILTER (weak_label_status = 'ABSTAIN') AS abstained,
       count(*) FILTER (weak_label_status = 'CONFLICT') AS conflicting,
       complaints / reviews AS complaint_rate, avg(rating) AS average_rating, {_TOP_COMPLAINT} AS top_complaint
FROM (SELECT *, count(*) OVER (PARTITION BY product_id, weak_label) AS label_reviews FROM {LABELED_STORE})
GROUP BY product_id
"""

WORST_PRODUCTS = f"""
SELECT weak_label,
       row_number() OVER (PARTITION BY weak_label ORDER BY count(*) / reviews DESC, count(*) DESC, product_id)::INT
           AS position,
       product_id, reviews, count(*) AS complaints, count(*) / reviews AS complaint_rate
FROM (SELECT *, count(*) OVER (PARTITION BY product_id) AS reviews FROM {LABELED_STORE})
WHERE reviews >= 20 AND {IS_COMPLAINT}
GROUP BY weak_label, product_id, reviews
QUALIFY position <= 10
"""

MOST_HELPFUL_COMPLAINTS = f"""
SELECT product_id, weak_label,
       row_number() OVER (kind ORDER BY helpful_votes DESC NULLS LAST, review_id)::INT AS position,
       review_id, helpful_votes, rating, review_date, cleaned_review_text, count(*) OVER kind AS group_complaints
FROM {LABELED_STORE}
WHERE {IS_COMPLAINT}
WINDOW kind AS (PARTITION BY product_id, weak_label)
QUALIFY position <= 3
"""

MONTHLY_LABEL_TREND = f"""
WITH reviews AS {_REVIEWS_WITH_MONTH},
grid AS (
    SELECT review_month, month_reviews, unnest((SELECT list(DISTINCT label) FROM label_rules)) AS label
    FROM (SELECT review_month, count(*) AS month_reviews FROM reviews GROUP BY review_month)),
cells AS (
    SELECT review_month, label, month_reviews,
           (SELECT count(*) FROM reviews WHERE review_month = grid.review_month AND weak_label = label) AS labeled
    FROM grid)
SELECT *, labeled / month_reviews AS share,
       (SELECT labeled / month_reviews FROM cells
        WHERE label = c.label AND datediff('month', review_month, c.review_month) = 1) AS previous_share,
       (SELECT sum(labeled) / sum(month_reviews) FROM cells
        WHERE label = c.label AND datediff('month', review_month, c.review_month) BETWEEN 0 AND 2) AS three_month_share
FROM cells c
"""

COMPLAINT_SPIKES = f"""
WITH months AS (
    SELECT product_id, review_month, count(*) AS reviews, {_COMPLAINT_COUNT} AS complaints, {_TOP_COMPLAINT} AS top_complaint
    FROM (SELECT *, count(*) OVER (PARTITION BY product_id, review_month, weak_label) AS label_reviews FROM {_REVIEWS_WITH_MONTH})
    GROUP BY product_id, review_month)
SELECT now.product_id, now.review_month, now.reviews, now.complaints, sum(was.reviews)::BIGINT AS prior_reviews,
       sum(was.complaints)::BIGINT AS prior_complaints, now.top_complaint
FROM months now JOIN months was ON now.product_id = was.product_id AND was.review_month < now.review_month
GROUP BY ALL
HAVING now.complaints >= 3 AND prior_reviews >= 10
   AND now.complaints * prior_reviews >= 2 * prior_complaints * now.reviews
"""

STORE_SCORECARD = f"""
SELECT store, count(DISTINCT product_id) AS products, count(*) AS reviews, {_COMPLAINT_COUNT} AS complaints,
       complaints / reviews AS complaint_rate, avg(rating) AS average_rating
FROM (SELECT *, (SELECT min(store) FROM product_meta WHERE parent_asin = product_id) AS store FROM {LABELED_STORE})
GROUP BY store
"""

CATEGORY_COMPLAINT_RATES = f"""
WITH delivered AS MATERIALIZED ({CANONICAL_REVIEWS})
SELECT category, count(DISTINCT product_id) AS products, count(*) AS reviews, {_COMPLAINT_COUNT} AS complaints,
       count(*) FILTER (weak_label_status = 'ABSTAIN') AS abstained, complaints / reviews AS complaint_rate
FROM {labeled(processed("delivered"))}
JOIN (SELECT DISTINCT parent_asin AS product_id, unnest(categories) AS category FROM product_meta) USING (product_id)
WHERE category IS NOT NULL
GROUP BY category
"""

LABEL_FEATURE_SUMMARY = f"""
SELECT {OUTCOME} AS outcome, verified_purchase, count(*) AS reviews, avg(rating) AS average_rating,
       avg(product_prior_average_rating) AS average_prior_rating,
       count(*) FILTER (product_prior_review_count = 0) AS first_reviews,
       avg(review_length_chars) AS average_chars, median(review_word_count::DOUBLE) AS median_words
FROM {LABELED_STORE}
GROUP BY outcome, verified_purchase
"""
