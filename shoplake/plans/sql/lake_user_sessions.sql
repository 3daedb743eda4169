WITH lake AS (
    SELECT folder_type, user_id, "timestamp" AT TIME ZONE 'UTC' AS "timestamp", price, NULL::TIMESTAMPTZ AS stored_at
    FROM {{compact_lake}}
    UNION ALL
    SELECT unnest(['ad_click', 'page_view', 'add_to_cart', 'purchase']), 'system_init',
           TIMESTAMPTZ '2000-01-01 00:00:00+00', 0, NULL
),
raw_ad_click AS (SELECT * FROM lake WHERE folder_type = 'ad_click'),
raw_page_view AS (SELECT * FROM lake WHERE folder_type = 'page_view'),
raw_add_to_cart AS (SELECT * FROM lake WHERE folder_type = 'add_to_cart'),
raw_purchase AS (SELECT * FROM lake WHERE folder_type = 'purchase')
SELECT * FROM {{fct_user_sessions}}
