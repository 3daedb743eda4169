WITH loaded AS (
    SELECT e.* EXCLUDE (ts, utc_date, stored)
    FROM {{raw_events}} e JOIN {{first_run_cutoffs}} ON stored < first_run_at OR utc_date >= products_from
),
raw_page_view AS (SELECT * EXCLUDE (kind) FROM loaded WHERE kind = 'page_view'),
raw_add_to_cart AS (SELECT * EXCLUDE (kind) FROM loaded WHERE kind = 'add_to_cart'),
raw_purchase AS (SELECT * EXCLUDE (kind) FROM loaded WHERE kind = 'purchase')
SELECT * FROM {{fct_daily_product_performance}}
