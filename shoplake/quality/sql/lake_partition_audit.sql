SELECT kind AS event_type, year, month, day,
       count(*) AS row_count,
       count(*) - count(DISTINCT coalesce(event_id, 'unknown')) AS surplus_rows,
       count(*) FILTER ([year(ts), month(ts), day(ts)] != [year, month, day]) AS off_date_rows,
       count(*) FILTER (stored > ts + INTERVAL 24 HOURS) AS late_rows,
       count(*) FILTER (stored < ts) AS early_rows,
       max(stored) AS last_stored_at
FROM {{raw_events}}
GROUP BY kind, year, month, day
