"""DuckDB SQL for the experiment run log reports."""

LATEST_RUN_VALUES = """
SELECT run_id, (SELECT max(run_name) FROM run_records WHERE run_id = r.run_id) AS run_name, kind, field_name,
       first(field_value ORDER BY logged_at DESC, field_value DESC) AS field_value, max(logged_at) AS logged_at,
       count(DISTINCT (logged_at, field_value)) AS versions
FROM run_records r
GROUP BY run_id, kind, field_name
"""

RUN_COMPARISON = rf"""
WITH fields AS (
    SELECT *, if(kind = 'metric' AND regexp_full_match(field_value, '[0-9]+(\.[0-9]+)?'),
                 try_cast(field_value AS DOUBLE), NULL) AS metric
    FROM ({LATEST_RUN_VALUES})),
runs AS (
    SELECT run_id, max(field_value) FILTER (kind = 'param' AND field_name = 'class_weight') AS class_weight,
           max(metric) FILTER (field_name = 'weak_val_accuracy') AS weak_val_accuracy,
           max(metric) FILTER (field_name = 'weak_val_macro_f1') AS weak_val_macro_f1,
           max(metric) FILTER (field_name = 'human_accuracy') AS human_accuracy,
           max(metric) FILTER (field_name = 'human_macro_f1') AS human_macro_f1
    FROM fields GROUP BY run_id)
SELECT *, if(weak_val_macro_f1 IS NULL, NULL,
             rank() OVER (PARTITION BY class_weight ORDER BY weak_val_macro_f1 DESC NULLS LAST)) AS f1_rank
FROM runs
"""
