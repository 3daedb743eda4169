WITH copies AS (
    SELECT year, month, day, coalesce(event_id, 'unknown') AS event_id, "timestamp" AS ts, false AS is_message
    FROM {{compact_lake}}
    WHERE folder_type = 'page_view'
    UNION ALL
    SELECT year(folder_date), month(folder_date), day(folder_date), event_id, occurred_at, true
    FROM {{last_arrivals}}
    WHERE event_type = 'page_view'
),
views AS (SELECT first(ts ORDER BY is_message DESC) AS ts FROM copies GROUP BY year, month, day, event_id)
SELECT dayname(ts) AS day_name, hour(ts)::INT AS hour_of_day, count(*) AS total_events,
       (rank() OVER (ORDER BY count(*) DESC))::INT AS traffic_rank
FROM views
GROUP BY day_name, hour_of_day
