-- Rows and control sums of the marts `sessions`, `products`, `sales` and `campaigns`, and of the reports on them.
SELECT table_name, row_count, coalesce(control_sum, 0)::DOUBLE AS control_sum
FROM (
    SELECT 'fct_user_sessions', count(*), sum(total_session_revenue) FROM sessions
    UNION ALL SELECT 'fct_daily_product_performance', count(*), sum(daily_revenue) FROM products
    UNION ALL SELECT 'fct_sales_transactions', count(*), sum(revenue) FROM sales
    UNION ALL SELECT 'fct_ad_campaigns', count(*), sum(total_clicks) FROM campaigns
    UNION ALL SELECT 'rpt_user_engagement', count(*), sum(rate)
        FROM (SELECT avg(is_bounce::INT) AS rate FROM sessions GROUP BY session_date)
    UNION ALL SELECT 'rpt_top_products', count(DISTINCT [product_name, category]), sum(daily_revenue) FROM products
    UNION ALL SELECT 'rpt_regional_performance', count(DISTINCT [location]), sum(total_views) FROM products
    UNION ALL SELECT 'rpt_customer_ltv', count(*), sum(revenue)
        FROM (SELECT sum(total_session_revenue) AS revenue FROM sessions WHERE is_buyer
              GROUP BY user_id ORDER BY revenue DESC NULLS LAST LIMIT 1000)
    UNION ALL SELECT 'rpt_peak_traffic_hours', count(*), sum(total_events) FROM {{rpt_peak_traffic_hours}}
) totals (table_name, row_count, control_sum)
