SELECT session_id,
       last(user_id ORDER BY ts, user_id) FILTER (user_id IS NOT NULL) AS user_id,
       min(ts) AS started_at, max(ts) AS ended_at, date_sub('second', started_at, ended_at) AS duration_seconds,
       count(DISTINCT utc_date) > 1 AS spans_midnight,
       count(*) AS event_count,
       coalesce(sum(price) FILTER (kind = 'purchase'), 0) AS revenue,
       bool_or(kind = 'ad_click') AS from_ad,
       CASE WHEN bool_or(kind = 'purchase') THEN 'purchase' WHEN bool_or(kind = 'add_to_cart') THEN 'cart_abandon'
            WHEN bool_or(kind = 'page_view') THEN 'browse' ELSE 'ad_click_only' END AS journey_type
FROM {{raw_events}}
WHERE session_id IS NOT NULL
GROUP BY session_id
