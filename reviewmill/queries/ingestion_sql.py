"""DuckDB SQL for the raw data profiling and ingestion queries."""

from reviewmill.queries.tables_sql import canonical, cleaned
from reviewmill.schemas import RAW_REVIEW_SCHEMA

_CASE_VARIANTS = "chr(304) || chr(305) || chr(383) || chr(8490), 'iisk'"

_PRODUCT_FILTER_RESULTS = f"""(
    SELECT parent_asin,
           coalesce(list_contains(categories, 'Headphones & Earbuds'), false) AS in_category,
           coalesce(regexp_matches(
               translate(title, {_CASE_VARIANTS}),
               '(^|[^a-z0-9])(headphones?|earbuds?|earphones?|headset|(in|over|on)-ear)([^a-z0-9]|$)', 'i'),
               false) AS title_matches,
           coalesce(regexp_full_match(translate(parent_asin, {_CASE_VARIANTS}), 'b[a-z0-9]{{9}}', 'i'), false)
               AS standard_id
    FROM product_meta)"""

HEADPHONE_PRODUCTS = f"""
SELECT DISTINCT parent_asin AS product_id FROM {_PRODUCT_FILTER_RESULTS} WHERE in_category AND title_matches AND standard_id
"""

_HEADPHONE_REVIEWS = f"(FROM raw_reviews WHERE parent_asin IN ({HEADPHONE_PRODUCTS}))"

CANONICAL_REVIEWS = f"SELECT * FROM {canonical('raw_reviews')}"

INGESTED_REVIEWS = f"SELECT * FROM {canonical(_HEADPHONE_REVIEWS)}"

PRODUCT_FILTER_FUNNEL = f"""
SELECT in_category, title_matches, standard_id, sum(listings)::BIGINT AS metadata_rows,
       count(parent_asin) AS products,
       sum((SELECT count(*) FROM raw_reviews r WHERE r.parent_asin = p.parent_asin))::BIGINT AS reviews
FROM (SELECT *, count(*) AS listings FROM {_PRODUCT_FILTER_RESULTS} GROUP BY ALL) p
GROUP BY in_category, title_matches, standard_id
"""

REVIEW_ATTRITION = f"""
WITH named AS (FROM raw_reviews WHERE parent_asin <> ''),
listed AS (FROM named SEMI JOIN product_meta USING (parent_asin)),
once AS (SELECT DISTINCT parent_asin, user_id, timestamp, text FROM {_HEADPHONE_REVIEWS}),
entering(step, outcome, remaining) AS (
    SELECT 1, 'no_product_id', count(*) FROM raw_reviews
    UNION ALL SELECT 2, 'unlisted_product', count(*) FROM named
    UNION ALL SELECT 3, 'other_product', count(*) FROM listed
    UNION ALL SELECT 4, 'duplicate', count(*) FROM {_HEADPHONE_REVIEWS}
    UNION ALL SELECT 5, 'no_text', count(*) FROM once
    UNION ALL SELECT 6, 'kept', count(*) FROM {cleaned("once", "text")})
SELECT step, outcome, remaining - lead(remaining, 1, 0) OVER (ORDER BY step) AS reviews,
       reviews / nullif(max(remaining) OVER (), 0) AS share
FROM entering
"""

DUPLICATE_REVIEWS = f"""
SELECT review_id, product_id, count(*) AS copies,
       count(DISTINCT (review_title, rating, helpful_votes, verified_purchase)) AS versions,
       min(helpful_votes) AS min_votes, max(helpful_votes) AS max_votes
FROM ({CANONICAL_REVIEWS})
GROUP BY review_id, product_id
HAVING copies > 1
"""


def _field_profile(column: str) -> str:
    is_blank = rf"regexp_full_match({column}::VARCHAR, '[ \t\n\v\f\r]*')"
    numeric_expr = (
        column if column in ("rating", "timestamp", "helpful_vote") else "NULL"
    )
    return f"""
    SELECT '{column}' AS column_name, count(*) AS total_rows, count(*) - count({column}) AS null_rows,
           count(*) FILTER ({is_blank}) AS blank_rows, count(DISTINCT {column}) AS distinct_values,
           min({numeric_expr}::DOUBLE) AS min_value, max({numeric_expr}::DOUBLE) AS max_value
    FROM raw_reviews"""


RAW_FIELD_PROFILE = " UNION ALL ".join(map(_field_profile, RAW_REVIEW_SCHEMA.names))

HEAVY_HITTERS = """
SELECT column_name, key_value, count(*) AS approx_rows, (SELECT count(*) FROM raw_reviews) AS total_rows
FROM (SELECT 'parent_asin' AS column_name, parent_asin AS key_value FROM raw_reviews
      UNION ALL SELECT 'user_id', user_id FROM raw_reviews)
WHERE key_value IS NOT NULL
GROUP BY column_name, key_value
HAVING 1000 * count(*) >= (SELECT count(*) FROM raw_reviews)
"""
