SELECT session_id, count(DISTINCT user_id) AS user_count, count(DISTINCT product_id) AS product_count,
       count(*) AS event_count
FROM {{raw_events}}
WHERE session_id IS NOT NULL
GROUP BY session_id
HAVING greatest(user_count, product_count) > 1
