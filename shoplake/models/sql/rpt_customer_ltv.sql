SELECT user_id,
       min(session_date) AS first_seen_date,
       sum(total_purchases)::BIGINT AS lifetime_orders,
       sum(total_session_revenue) AS lifetime_revenue,
       lifetime_revenue / lifetime_orders AS avg_order_value,
       CASE WHEN round(lifetime_revenue, 6) > 500 THEN 'VIP'
            WHEN round(lifetime_revenue, 6) > 100 THEN 'Regular' ELSE 'One-Time' END AS customer_segment
FROM {{fct_user_sessions}}
WHERE is_buyer
GROUP BY user_id
ORDER BY round(lifetime_revenue, 6) DESC NULLS LAST, user_id NULLS FIRST
LIMIT 1000
