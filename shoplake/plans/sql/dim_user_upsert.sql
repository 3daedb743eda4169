SELECT user_id, min(ts) AS first_seen_at, max(ts) AS last_seen_at, count(*) AS event_count,
       count(*) FILTER (kind = 'purchase') AS order_count,
       coalesce(sum(price) FILTER (kind = 'purchase'), 0) AS revenue,
       last(device ORDER BY ts, device) FILTER (device IS NOT NULL) AS last_device,
       last(location ORDER BY ts, location) FILTER (location IS NOT NULL) AS last_location
FROM {{raw_events}}
WHERE user_id IS NOT NULL
GROUP BY user_id
