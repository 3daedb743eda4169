WITH early AS (SELECT * EXCLUDE (ts, utc_date, stored) FROM {{raw_events}} WHERE stored < TIMESTAMP '2026-01-19 12:00:00'),
first_load AS (
    WITH raw_ad_click AS (SELECT * EXCLUDE (kind) FROM early WHERE kind = 'ad_click'),
    raw_page_view AS (SELECT * EXCLUDE (kind) FROM early WHERE kind = 'page_view'),
    raw_add_to_cart AS (SELECT * EXCLUDE (kind) FROM early WHERE kind = 'add_to_cart'),
    raw_purchase AS (SELECT * EXCLUDE (kind) FROM early WHERE kind = 'purchase')
    FROM {{full_refresh}} UNION ALL FROM {{raw_totals}}
),
stored_tables AS (
    SELECT 1 AS load_number, * FROM first_load
    UNION ALL SELECT 2, * FROM {{daily_run}}
    UNION ALL SELECT 2, * FROM {{raw_totals}}
),
views (table_name, view_name) AS (
    VALUES ('raw_ad_click', 'stg_ad_clicks'), ('raw_page_view', 'stg_page_views'),
           ('raw_add_to_cart', 'stg_add_to_cart'), ('raw_purchase', 'stg_purchase')
)
SELECT * FROM stored_tables
UNION ALL
SELECT load_number, view_name, row_count, if(view_name = 'stg_ad_clicks', 0, control_sum)
FROM stored_tables JOIN views USING (table_name)
