WITH views AS (
    SELECT DISTINCT event_id, product_id, ts FROM {{timely_events}}
    WHERE kind = 'page_view' AND event_id IS NOT NULL AND product_id IS NOT NULL
)
SELECT window_start,
       (row_number() OVER (PARTITION BY window_start ORDER BY count(*) DESC, product_id))::INT AS trend_rank,
       product_id, count(*) AS view_count
FROM (SELECT product_id, time_bucket(INTERVAL 6 HOURS, ts) - to_hours(unnest([0, 6, 12, 18])) AS window_start FROM views)
GROUP BY window_start, product_id
QUALIFY trend_rank <= 5
