SELECT session_date, is_ad_traffic, count(*) AS user_days,
       count(*) FILTER (is_buyer) / user_days AS buyer_rate, count(*) FILTER (is_bounce) / user_days AS bounce_rate,
       coalesce(sum(total_session_revenue), 0) AS revenue, revenue / user_days AS revenue_per_user_day
FROM {{fct_user_sessions}}
GROUP BY session_date, is_ad_traffic
