-- Rows and control sums per mart day and per report, for the raw rows in `lake`, whose table is their `kind`.
WITH raw_ad_click AS (SELECT * EXCLUDE (kind) FROM lake WHERE kind = 'ad_click'),
raw_page_view AS (SELECT * EXCLUDE (kind) FROM lake WHERE kind = 'page_view'),
raw_add_to_cart AS (SELECT * EXCLUDE (kind) FROM lake WHERE kind = 'add_to_cart'),
raw_purchase AS (SELECT * EXCLUDE (kind) FROM lake WHERE kind = 'purchase')
SELECT table_name, date_key, count(*) AS row_count, coalesce(sum(amount), 0) AS control_sum
FROM (
    SELECT 'fct_user_sessions', session_date, total_session_revenue FROM {{fct_user_sessions}}
    UNION ALL SELECT 'fct_daily_product_performance', date_key, daily_revenue FROM {{fct_daily_product_performance}}
    UNION ALL SELECT 'fct_sales_transactions', transaction_time::DATE, revenue FROM {{fct_sales_transactions}}
    UNION ALL SELECT 'fct_ad_campaigns', click_date, total_clicks FROM {{fct_ad_campaigns}}
) marts (table_name, date_key, amount)
GROUP BY table_name, date_key
UNION ALL BY NAME
SELECT * FROM {{full_refresh}} WHERE table_name LIKE 'rpt%'
