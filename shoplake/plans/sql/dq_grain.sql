WITH raw_keys AS (
    SELECT 'fct_user_sessions' AS table_name, [utc_date::TEXT, user_id] AS key, * FROM {{raw_events}}
    UNION ALL SELECT 'fct_daily_product_performance', [utc_date::TEXT, location, product_id, product_name, category], *
        FROM {{raw_events}} WHERE kind = 'page_view'
    UNION ALL SELECT 'fct_ad_campaigns',
                     [utc_date::TEXT, coalesce(ad_source, 'unknown'), coalesce(campaign_id, 'organic'), location], *
        FROM {{raw_events}} WHERE kind = 'ad_click'
),
first_run AS (SELECT * FROM raw_keys WHERE stored < TIMESTAMP '2026-01-19 12:00:00'),
cutoffs AS (SELECT table_name, max(utc_date) AS cutoff FROM first_run GROUP BY table_name),
stored_keys AS (
    SELECT DISTINCT table_name, key FROM first_run
    UNION ALL SELECT DISTINCT table_name, key FROM raw_keys LEFT JOIN cutoffs USING (table_name)
        WHERE cutoff IS NULL OR utc_date >= cutoff
    UNION ALL SELECT 'fct_sales_transactions', [transaction_id] FROM {{inc_sales_transactions}}
)
SELECT table_name, coalesce(sum(n), 0)::BIGINT AS row_count, count(n) AS distinct_keys,
       count(*) FILTER (n > 1) AS repeated_keys, repeated_keys = 0 AS passed
FROM unnest(['fct_user_sessions', 'fct_daily_product_performance', 'fct_sales_transactions', 'fct_ad_campaigns'])
    AS marts (table_name)
LEFT JOIN (SELECT table_name, count(*) AS n FROM stored_keys GROUP BY table_name, key) USING (table_name)
GROUP BY table_name
