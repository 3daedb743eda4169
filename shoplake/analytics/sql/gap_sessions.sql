WITH paused AS (
    SELECT *, ts > lag(ts) OVER (PARTITION BY user_id ORDER BY ts) + INTERVAL 30 MINUTES AS after_pause
    FROM {{raw_events}} WHERE user_id IS NOT NULL
),
numbered AS (
    SELECT *, (1 + count(*) FILTER (after_pause) OVER (PARTITION BY user_id ORDER BY ts))::INT AS session_number
    FROM paused
)
SELECT user_id, session_number, min(ts) AS started_at, max(ts) AS ended_at, count(*) AS event_count,
       count(*) FILTER (kind = 'purchase') AS purchases, coalesce(sum(price) FILTER (kind = 'purchase'), 0) AS revenue
FROM numbered
GROUP BY ALL
