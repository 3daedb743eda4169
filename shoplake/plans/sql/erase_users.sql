WITH erased AS {{dormant_users}},
remaining AS (SELECT * EXCLUDE (ts, utc_date, stored) FROM {{raw_events}} ANTI JOIN erased USING (user_id)),
old_totals AS (FROM {{full_refresh}} UNION ALL FROM {{raw_totals}}),
new_totals AS (
    WITH raw_ad_click AS (SELECT * EXCLUDE (kind) FROM remaining WHERE kind = 'ad_click'),
    raw_page_view AS (SELECT * EXCLUDE (kind) FROM remaining WHERE kind = 'page_view'),
    raw_add_to_cart AS (SELECT * EXCLUDE (kind) FROM remaining WHERE kind = 'add_to_cart'),
    raw_purchase AS (SELECT * EXCLUDE (kind) FROM remaining WHERE kind = 'purchase')
    FROM {{full_refresh}} UNION ALL FROM {{raw_totals}}
),
pieces AS (SELECT record_id, unnest(regexp_split_to_array(payload, '["'']')) AS user_id FROM quarantine_records)
SELECT table_name, old_totals.row_count AS rows_before, new_totals.row_count AS rows_after, new_totals.control_sum
FROM old_totals JOIN new_totals USING (table_name)
UNION ALL
SELECT 'quarantine_records', count(*),
       count(*) - (SELECT count(DISTINCT record_id) FROM pieces JOIN erased USING (user_id)), 0
FROM quarantine_records
