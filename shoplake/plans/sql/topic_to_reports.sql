WITH lake AS (
    SELECT * REPLACE ("timestamp" AT TIME ZONE 'UTC' AS "timestamp"), NULL::TIMESTAMPTZ AS stored_at
    FROM {{raw_tables_scan}}
),
raw_ad_click AS (SELECT * FROM lake WHERE event_type = 'ad_click'),
raw_page_view AS (SELECT * FROM lake WHERE event_type = 'page_view'),
raw_add_to_cart AS (SELECT * FROM lake WHERE event_type = 'add_to_cart'),
raw_purchase AS (SELECT * FROM lake WHERE event_type = 'purchase')
SELECT * FROM {{rpt_top_products}}
