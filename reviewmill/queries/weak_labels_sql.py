"""DuckDB SQL for weak labeling and rule analysis reports."""

from reviewmill.queries.tables_sql import (
    HAS_PHRASE,
    HUMAN_LABELS,
    LABELED_STORE,
    LOWERCASE_TEXT,
    PROCESSED_STORE,
    RULE_FIRES,
    labeled,
)

_FIRED_RULES = f"(SELECT review_id, rule_id, label, phrase FROM {PROCESSED_STORE} JOIN label_rules ON {RULE_FIRES})"

LABELED_REVIEWS = f"SELECT * FROM {LABELED_STORE}"

LABEL_DISTRIBUTION = f"""
SELECT *, sum(reviews) OVER (PARTITION BY weak_label_status)::BIGINT AS status_reviews,
       sum(reviews) OVER ()::BIGINT AS total_reviews,
       reviews / total_reviews AS share, reviews / status_reviews AS share_of_status
FROM (SELECT weak_label_status, weak_label, count(*) AS reviews FROM {LABELED_STORE} GROUP BY ALL)
"""

RULE_HITS = f"""
SELECT review_id, label, list_sort(list(DISTINCT phrase)) AS phrases,
       count(*) OVER (PARTITION BY review_id)::INT AS labels_fired
FROM {_FIRED_RULES}
GROUP BY review_id, label
"""

RULE_COVERAGE = f"""
WITH reviews AS {LABELED_STORE}
SELECT rule_id, label, phrase, count(*) FILTER (fires) AS hits,
       count(*) FILTER (fires AND weak_label_status = 'LABELED') AS labeled_hits,
       count(*) FILTER (fires AND weak_label_status = 'CONFLICT') AS conflict_hits,
       count(review_id) - hits AS rating_blocked, hits / nullif((SELECT count(*) FROM reviews), 0) AS coverage
FROM (SELECT *, {RULE_FIRES} AS fires FROM label_rules LEFT JOIN reviews ON {HAS_PHRASE})
GROUP BY rule_id, label, phrase
"""

RULE_CONFLICT_PAIRS = f"""
WITH hits AS (SELECT *, count(*) OVER (PARTITION BY label) AS label_reviews FROM ({RULE_HITS}))
SELECT a.label AS label_a, b.label AS label_b, count(*) AS both_reviews,
       count(*) FILTER (a.labels_fired = 2) AS only_pair_reviews,
       max(a.label_reviews) AS a_reviews, max(b.label_reviews) AS b_reviews,
       both_reviews / (a_reviews + b_reviews - both_reviews) AS overlap
FROM hits a JOIN hits b ON a.review_id = b.review_id AND a.label < b.label
GROUP BY label_a, label_b
"""

RULE_ABLATION = f"""
WITH remaining AS (
    SELECT rule_id, count(DISTINCT label) AS labels_before,
           count(DISTINCT label) FILTER (fired_id <> rule_id) AS labels_after
    FROM (SELECT review_id, label, rule_id AS fired_id, unnest((SELECT list(rule_id) FROM label_rules)) AS rule_id
          FROM {_FIRED_RULES})
    GROUP BY rule_id, review_id)
SELECT rule_id, label, phrase, count(*) FILTER (labels_before = 1 AND labels_after = 0) AS labels_lost,
       count(*) FILTER (labels_before > 1 AND labels_after = 1) AS conflicts_resolved,
       count(*) FILTER (labels_after = 1) AS labeled_without
FROM label_rules LEFT JOIN remaining USING (rule_id)
GROUP BY rule_id, label, phrase
"""

RULE_PRECISION = f"""
WITH votes AS (
    SELECT rule_id, human_label, count(*) AS n
    FROM human_labels JOIN label_rules ON {RULE_FIRES}
    WHERE list_contains({HUMAN_LABELS}, human_label)
    GROUP BY ALL)
SELECT rule_id, label, phrase, coalesce(sum(n), 0)::BIGINT AS hits,
       coalesce(sum(n) FILTER (human_label = label), 0)::BIGINT AS correct, correct / nullif(hits, 0) AS precision,
       first(human_label ORDER BY n DESC, human_label) FILTER (human_label <> label) AS top_confusion
FROM label_rules LEFT JOIN votes USING (rule_id)
GROUP BY rule_id, label, phrase
"""

RELABELED_SHEETS = f"""
SELECT sheet_id, annotation_id, review_id, old_label, old_status, weak_label, weak_label_status,
       weak_label IS DISTINCT FROM old_label OR weak_label_status IS DISTINCT FROM old_status AS changed
FROM {labeled("(SELECT * RENAME (weak_label AS old_label, weak_label_status AS old_status) FROM sheet_metadata)")}
"""

SUGGESTED_PHRASES = rf"""
WITH stretches AS (
    SELECT review_id, weak_label,
           string_split(unnest(regexp_extract_all({LOWERCASE_TEXT}, '[\pL\pN'']+( [\pL\pN'']+)+')), ' ') AS words
    FROM {LABELED_STORE} WHERE weak_label_status <> 'CONFLICT'),
held AS (
    SELECT DISTINCT review_id, weak_label, array_to_string(words[start:start + size - 1], ' ') AS phrase
    FROM (SELECT *, unnest(range(1, len(words))) AS start FROM stretches), unnest([2, 3]) sizes(size)
    WHERE start + size - 1 <= len(words)),
phrases AS (
    SELECT phrase, mode(weak_label) AS label, count(weak_label) AS labeled_reviews,
           list_max(map_values(histogram(weak_label)))::BIGINT AS agreeing_reviews,
           agreeing_reviews / labeled_reviews AS purity, count(*) - labeled_reviews AS abstained_reviews
    FROM held GROUP BY phrase)
SELECT * FROM phrases p
WHERE agreeing_reviews >= 5 AND 5 * agreeing_reviews >= 4 * labeled_reviews AND abstained_reviews >= 1
  AND NOT EXISTS (FROM label_rules r WHERE contains(p.phrase, r.phrase))
"""
