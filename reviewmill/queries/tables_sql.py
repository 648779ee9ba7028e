"""Shared DuckDB SQL transformations, kept simple to serve as a reference for validating the Spark code."""

MODEL_LABELS = "['NO_COMPLAINT', 'FUNCTIONALITY', 'BUILD_QUALITY', 'SHIPPING', 'FIT_COMPATIBILITY', 'USABILITY_SETUP']"
HUMAN_LABELS = f"list_append({MODEL_LABELS}, 'OTHER')"
IS_COMPLAINT = "weak_label_status = 'LABELED' AND weak_label <> 'NO_COMPLAINT'"
OUTCOME = "if(weak_label_status = 'LABELED', weak_label, weak_label_status)"

# Unlike DuckDB's lower(), full Unicode lowercasing maps dotted capital I to two code points and handles final sigma.
LOWERCASE_TEXT = r"lower(regexp_replace(replace(cleaned_review_text, 'İ', 'i' || chr(775)), '(\pL)Σ(\PL|$)', '\1ς\2', 'g'))"
HAS_PHRASE = f"contains({LOWERCASE_TEXT}, phrase)"
RULE_FIRES = f"{HAS_PHRASE} AND (min_rating IS NULL OR rating >= min_rating)"


def _ascii_json(column: str) -> str:
    return rf"""if({column} IS NULL, 'null', '"' || coalesce(array_to_string(list_transform(
        regexp_extract_all({column}, '(?s).'), lambda c: CASE
            WHEN unicode(c) IN (8, 9, 10, 12, 13, 34, 92) THEN (to_json(c)::VARCHAR)[2:-2]
            WHEN unicode(c) BETWEEN 32 AND 126 THEN c
            WHEN unicode(c) < 65536 THEN printf('\u%04x', unicode(c))
            ELSE printf('\u%04x\u%04x', 55296 + (unicode(c) - 65536) // 1024, 56320 + (unicode(c) & 1023))
        END), ''), '') || '"')"""


def canonical(raw_reviews: str) -> str:
    return f"""(
        SELECT sha256('[' || {_ascii_json("parent_asin")} || ', ' || {_ascii_json("user_id")} || ', '
                      || coalesce(timestamp::VARCHAR, 'null') || ', ' || {_ascii_json("text")} || ']') AS review_id,
               parent_asin AS product_id, title AS review_title, text AS review_text, rating, timestamp,
               helpful_vote AS helpful_votes, verified_purchase
        FROM {raw_reviews})"""


def deduplicated(reviews: str) -> str:
    return f"""(
        FROM {reviews}
        QUALIFY 1 = row_number() OVER (PARTITION BY review_id ORDER BY helpful_votes DESC NULLS LAST, sha256(
            '{{' || concat_ws(',',
                '"helpful_votes":' || helpful_votes, '"product_id":' || to_json(product_id),
                '"rating":' || if(isnan(rating), '"NaN"', rating::VARCHAR),
                '"review_id":' || to_json(review_id), '"review_text":' || to_json(review_text),
                '"review_title":' || to_json(review_title), '"timestamp":' || timestamp,
                '"verified_purchase":' || verified_purchase) || '}}')))"""


def with_review_dates(reviews: str) -> str:
    return f"""(
        SELECT *,
               epoch_ms(if(timestamp BETWEEN -62135596800000 AND 253402300799999, timestamp, NULL)) AS review_datetime,
               review_datetime::DATE AS review_date
        FROM {reviews})"""


def cleaned(reviews: str, text_column: str = "review_text") -> str:
    return rf"""(
        SELECT *,
               trim(regexp_replace(regexp_replace({text_column}, '<br[ \t\n\v\f\r]*/?>', ' ', 'gi'),
                                   '[ \t\n\v\f\r]+', ' ', 'g'), ' ') AS cleaned_review_text,
               length(cleaned_review_text)::INT AS review_length_chars,
               len(string_split(cleaned_review_text, ' '))::INT AS review_word_count
        FROM {with_review_dates(reviews)}
        WHERE cleaned_review_text <> '')"""


def with_history(reviews: str) -> str:
    return f"""(
        SELECT *, count(*) OVER earlier AS product_prior_review_count,
               avg(rating) OVER earlier AS product_prior_average_rating
        FROM {reviews}
        WINDOW earlier AS (PARTITION BY product_id ORDER BY timestamp::HUGEINT NULLS FIRST
                           RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING))"""


def processed(reviews: str) -> str:
    return f"""(
        SELECT review_id, product_id, review_title, review_text, rating, timestamp, helpful_votes, verified_purchase,
               cleaned_review_text, review_datetime, review_date, review_length_chars, review_word_count,
               product_prior_review_count, product_prior_average_rating
        FROM {with_history(cleaned(deduplicated(reviews)))})"""


def labeled(reviews: str) -> str:
    return f"""(
        SELECT * EXCLUDE (fired), if(len(fired) = 1, fired[1], NULL) AS weak_label,
               CASE WHEN len(fired) = 1 THEN 'LABELED' WHEN len(fired) > 1 THEN 'CONFLICT' ELSE 'ABSTAIN' END
                   AS weak_label_status
        FROM (SELECT *, (SELECT list(DISTINCT label) FROM label_rules WHERE {RULE_FIRES}) AS fired FROM {reviews}))"""


PROCESSED_STORE = processed("ingested_reviews")
LABELED_STORE = labeled(PROCESSED_STORE)
STORE_AND_UPDATES = (
    "(FROM ingested_reviews UNION ALL SELECT * EXCLUDE (loaded_at) FROM review_updates)"
)
