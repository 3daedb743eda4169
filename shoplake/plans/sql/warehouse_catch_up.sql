WITH held AS (
    SELECT folder_type AS kind, false AS is_message, NULL::TIMESTAMPTZ AS stored_at,
           * EXCLUDE (folder_type, stored_at) REPLACE ("timestamp" AT TIME ZONE 'UTC' AS "timestamp")
    FROM {{compact_lake}}
),
sent AS (
    SELECT event_type AS kind, true AS is_message, * REPLACE ("timestamp" AT TIME ZONE 'UTC' AS "timestamp")
    FROM {{raw_tables_scan}}
),
merged AS MATERIALIZED (
    FROM (FROM held UNION ALL BY NAME FROM sent)
    QUALIFY row_number() OVER (
        PARTITION BY kind, year, month, day, coalesce(event_id, 'unknown') ORDER BY is_message DESC) = 1
),
old_totals AS (WITH lake AS MATERIALIZED (FROM held) FROM {{totals_by_day}}),
new_totals AS (WITH lake AS (FROM merged) FROM {{totals_by_day}})
SELECT coalesce(o.table_name, n.table_name) AS table_name, coalesce(o.date_key, n.date_key) AS date_key,
       coalesce(o.row_count, 0) AS rows_before, coalesce(n.row_count, 0) AS rows_after,
       coalesce(o.control_sum, 0) AS sum_before, coalesce(n.control_sum, 0) AS sum_after
FROM old_totals o FULL JOIN new_totals n ON o.table_name = n.table_name AND o.date_key IS NOT DISTINCT FROM n.date_key
