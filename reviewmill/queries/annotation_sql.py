"""DuckDB SQL for annotation sheet validation and weak-label metrics."""

from reviewmill.queries.tables_sql import (
    HUMAN_LABELS,
    LABELED_STORE,
    MODEL_LABELS,
    OUTCOME,
    labeled,
)

SHEET_LABEL_FAULTS = rf"""
SELECT sheet_id, annotation_id, review_id, human_label,
       if(regexp_full_match(coalesce(human_label, ''), '[\pZ\t\n\v\f\r\x85]*'), 'missing', 'invalid') AS fault
FROM human_labels
WHERE NOT coalesce(list_contains({HUMAN_LABELS}, human_label), false)
"""

SHEET_DUPLICATE_KEYS = " UNION ALL ".join(
    f"""
    SELECT '{table}' AS table_name, sheet_id, '{column}' AS column_name, {column}::VARCHAR AS key_value,
           count(*) AS occurrences
    FROM {table} GROUP BY sheet_id, {column} HAVING count(*) > 1"""
    for table in ("human_labels", "sheet_metadata")
    for column in ("annotation_id", "review_id")
)

SHEET_ID_MISMATCHES = """
WITH returned AS (SELECT sheet_id, review_id FROM human_labels),
issued AS (SELECT sheet_id, review_id FROM sheet_metadata)
SELECT *, count(*) OVER (PARTITION BY sheet_id, missing_from) AS sheet_missing
FROM (SELECT *, 'sheet_metadata' AS missing_from FROM (FROM returned EXCEPT FROM issued)
      UNION ALL SELECT *, 'human_labels' FROM (FROM issued EXCEPT FROM returned))
"""

SHEET_FINDINGS = f"""
SELECT sheet_id, fault, 'human_label' AS column_name, human_label AS value, annotation_id FROM ({SHEET_LABEL_FAULTS})
UNION ALL SELECT sheet_id, 'repeated in ' || table_name, column_name, key_value, NULL FROM ({SHEET_DUPLICATE_KEYS})
UNION ALL SELECT sheet_id, 'absent from ' || missing_from, 'review_id', review_id, NULL FROM ({SHEET_ID_MISMATCHES})
"""

MERGED_SHEETS = """
SELECT h.* EXCLUDE (copies), weak_label, weak_label_status
FROM (SELECT *, count(*) OVER (PARTITION BY sheet_id, annotation_id, review_id) AS copies FROM human_labels) h
LEFT JOIN (SELECT *, count(*) OVER (PARTITION BY sheet_id, annotation_id, review_id) AS copies FROM sheet_metadata) m
    USING (sheet_id, annotation_id, review_id)
WHERE h.copies = 1 AND coalesce(m.copies, 1) = 1
"""

SHEET_VERDICTS = f"""
WITH counted AS (
    SELECT sheet_id,
           (SELECT count(*) FROM human_labels WHERE sheet_id = s.sheet_id) AS human_rows,
           (SELECT count(*) FROM sheet_metadata WHERE sheet_id = s.sheet_id) AS metadata_rows,
           (SELECT coalesce(sum(occurrences - 1), 0)::BIGINT FROM ({SHEET_DUPLICATE_KEYS}) WHERE sheet_id = s.sheet_id)
               AS repeated_ids,
           (SELECT count(*) FROM ({SHEET_LABEL_FAULTS}) WHERE sheet_id = s.sheet_id AND fault = 'missing')
               AS missing_labels,
           (SELECT count(*) FROM ({SHEET_LABEL_FAULTS}) WHERE sheet_id = s.sheet_id AND fault = 'invalid')
               AS invalid_labels,
           (SELECT count(*) FROM ({SHEET_ID_MISMATCHES}) WHERE sheet_id = s.sheet_id) AS unmatched_reviews
    FROM (SELECT sheet_id FROM human_labels UNION SELECT sheet_id FROM sheet_metadata) s),
agreeing AS (
    SELECT sheet_id, avg(coalesce(weak_label = human_label, false)::INT) AS share
    FROM human_labels JOIN sheet_metadata USING (sheet_id, annotation_id, review_id)
    WHERE weak_label_status = 'LABELED'
    GROUP BY sheet_id)
SELECT counted.*,
       human_rows = 500 AND metadata_rows = 500
           AND repeated_ids + missing_labels + invalid_labels + unmatched_reviews = 0 AS passed,
       if(passed, share, NULL) AS agreement
FROM counted LEFT JOIN agreeing USING (sheet_id)
"""

HUMAN_LABELS_BY_WEAK_STATUS = f"""
SELECT *, sum(annotations) OVER (PARTITION BY weak_label_status)::BIGINT AS status_total,
       sum(annotations) OVER (PARTITION BY human_label)::BIGINT AS label_total,
       annotations / status_total AS share_of_status
FROM (SELECT weak_label_status, human_label, count(*) AS annotations
      FROM ({MERGED_SHEETS}) WHERE human_label IS NOT NULL GROUP BY ALL)
"""

WEAK_LABEL_PRECISION = f"""
WITH judged AS (
    SELECT weak_label, coalesce(weak_label = human_label, false) AS agrees
    FROM ({MERGED_SHEETS}) WHERE weak_label_status = 'LABELED')
SELECT weak_label, count(*) AS total, count(*) FILTER (agrees) AS correct, correct / total AS precision,
       (SELECT avg(agrees::INT) FROM judged) AS overall_agreement
FROM judged WHERE weak_label IS NOT NULL GROUP BY weak_label
"""

WEAK_LABEL_REPORT = f"""
WITH judged AS (FROM ({MERGED_SHEETS}) WHERE list_contains({MODEL_LABELS}, human_label)),
counted AS (
    SELECT label, (SELECT count(*) FROM judged WHERE human_label = label) AS support,
           (SELECT count(*) FROM judged WHERE weak_label = label) AS predicted,
           (SELECT count(*) FROM judged WHERE weak_label = label AND human_label = label) AS correct
    FROM unnest({MODEL_LABELS}) labels(label)),
scores AS (
    SELECT label, coalesce(correct / nullif(predicted, 0), 0) AS precision,
           coalesce(correct / nullif(support, 0), 0) AS recall,
           coalesce(2 * precision * recall / nullif(precision + recall, 0), 0) AS f1, support
    FROM counted)
SELECT *, (SELECT coalesce(sum(correct) / nullif(sum(support), 0), 0) FROM counted) AS accuracy
FROM (FROM scores
      UNION ALL SELECT 'macro avg', avg(precision), avg(recall), avg(f1), sum(support)::BIGINT FROM scores
      UNION ALL SELECT 'weighted avg', sum(precision * support) / greatest(sum(support), 1),
                       sum(recall * support) / greatest(sum(support), 1),
                       sum(f1 * support) / greatest(sum(support), 1), sum(support)::BIGINT FROM scores)
"""

WEAK_LABEL_CONFUSION = f"""
SELECT list_position({MODEL_LABELS}, true_label)::INT AS position, true_label,
       count(*) FILTER (weak_label = 'NO_COMPLAINT') AS no_complaint,
       count(*) FILTER (weak_label = 'FUNCTIONALITY') AS functionality,
       count(*) FILTER (weak_label = 'BUILD_QUALITY') AS build_quality,
       count(*) FILTER (weak_label = 'SHIPPING') AS shipping,
       count(*) FILTER (weak_label = 'FIT_COMPATIBILITY') AS fit_compatibility,
       count(*) FILTER (weak_label = 'USABILITY_SETUP') AS usability_setup,
       count(human_label) - count(*) FILTER (list_contains({MODEL_LABELS}, weak_label)) AS no_prediction
FROM unnest({MODEL_LABELS}) labels(true_label) LEFT JOIN ({MERGED_SHEETS}) ON human_label = true_label
GROUP BY true_label
"""

COMPLAINT_PREVALENCE = f"""
WITH annotated AS (
    SELECT {OUTCOME} AS stratum, human_label
    FROM {labeled("human_labels")} WHERE list_contains({HUMAN_LABELS}, human_label)),
strata AS (
    FROM (SELECT {OUTCOME} AS stratum, count(*) AS in_corpus FROM {LABELED_STORE} GROUP BY ALL)
    JOIN (SELECT stratum, count(*) AS in_sample FROM annotated GROUP BY ALL) USING (stratum))
SELECT human_label, count(stratum) AS sample_rows,
       sample_rows / nullif((SELECT count(*) FROM annotated), 0) AS sample_share,
       coalesce(sum(in_corpus / in_sample), 0) / (SELECT sum(in_corpus) FROM strata) AS estimated_share
FROM unnest({HUMAN_LABELS}) labels(human_label) LEFT JOIN annotated USING (human_label) LEFT JOIN strata USING (stratum)
GROUP BY human_label
"""

SHEET_CSV_ROUND_TRIP = """
SELECT sheet_id, annotation_id, nullif(review_id, '') AS review_id,
       nullif(cleaned_review_text, '') AS cleaned_review_text, rating, nullif(human_label, '') AS human_label,
       nullif(notes, '') AS notes
FROM human_labels
"""

MAJORITY_LABELS = f"""
WITH votes AS (
    SELECT m.*, human_label, count(*) OVER (PARTITION BY review_id, human_label) AS same
    FROM ({MERGED_SHEETS}) JOIN sheet_metadata m USING (sheet_id, annotation_id, review_id)
    WHERE list_contains({HUMAN_LABELS}, human_label))
SELECT review_id, first(cleaned_review_text ORDER BY sheet_id, annotation_id) AS cleaned_review_text,
       first(rating ORDER BY sheet_id, annotation_id) AS rating,
       if(2 * max(same) > count(*), arg_max(human_label, same), NULL) AS human_label,
       2 * max(same) <= count(*) AS disputed, count(*) AS votes, max(same) AS top_votes, min(sheet_id) AS first_sheet_id
FROM votes GROUP BY review_id
"""
