SELECT utc_date AS session_date,
       user_id,
       min(ts) AS session_start_at,
       max(ts) AS session_end_at,
       date_sub('second', session_start_at, session_end_at) AS session_duration_seconds,
       count(*) FILTER (kind = 'page_view') AS total_page_views,
       count(*) FILTER (kind = 'add_to_cart') AS total_cart_adds,
       count(*) FILTER (kind = 'purchase') AS total_purchases,
       count(*) FILTER (kind = 'ad_click') AS total_ad_clicks,
       sum(if(kind = 'purchase', price, 0)) AS total_session_revenue,
       total_purchases > 0 AS is_buyer,
       total_ad_clicks > 0 AS is_ad_traffic,
       count(*) = 1 AND NOT is_buyer AS is_bounce
FROM {{raw_events}}
GROUP BY utc_date, user_id
