WITH sales AS (SELECT *, count(transaction_id) OVER (PARTITION BY transaction_id) AS n FROM {{fct_sales_transactions}})
SELECT *, failed_rows = 0 AS passed, bool_and(failed_rows = 0) OVER () AS reports_written
FROM (
    SELECT 'sales_id_present', count(*) FROM sales WHERE transaction_id IS NULL
    UNION ALL SELECT 'sales_id_unique', count(*) FROM sales WHERE n > 1
    UNION ALL SELECT 'sales_revenue_present', count(*) FROM sales WHERE revenue IS NULL
    UNION ALL SELECT 'sessions_grain', count(*) FILTER (n > 1)
        FROM (SELECT count(*) OVER (PARTITION BY session_date, user_id) AS n FROM {{fct_user_sessions}})
    UNION ALL SELECT 'product_grain', count(*) FILTER (n > 1)
        FROM (SELECT count(*) OVER (PARTITION BY date_key, location, product_id, product_name, category) AS n
              FROM {{fct_daily_product_performance}})
    UNION ALL SELECT 'campaign_grain', count(*) FILTER (n > 1)
        FROM (SELECT count(*) OVER (PARTITION BY click_date, ad_source, campaign_id, location) AS n
              FROM {{fct_ad_campaigns}})
) checks (check_name, failed_rows)
