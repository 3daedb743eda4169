SELECT dayname(ts) AS day_name, hour(ts)::INT AS hour_of_day, count(*) AS total_events,
       (rank() OVER (ORDER BY count(*) DESC))::INT AS traffic_rank
FROM {{raw_events}}
WHERE kind = 'page_view'
GROUP BY day_name, hour_of_day
ORDER BY min(dayofweek(ts)), hour_of_day
