SELECT user_id, min(date_key) AS first_seen_date, max(date_key) AS last_seen_date,
       count(DISTINCT date_key) AS total_visit_days, count(*) AS lifetime_orders,
       coalesce(sum(price), 0) AS lifetime_revenue,
       CASE WHEN round(lifetime_revenue, 6) > 500 THEN 'VIP'
            WHEN round(lifetime_revenue, 6) > 100 THEN 'Regular' ELSE 'One-Time' END AS customer_segment
FROM {{stg_purchase}}
GROUP BY user_id
