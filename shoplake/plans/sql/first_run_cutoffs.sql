-- Each mart's cutoff after a run that saw what was stored before 2026-01-19 12:00 UTC.
SELECT coalesce(max(utc_date), '-infinity') AS sessions_from,
       coalesce(max(utc_date) FILTER (kind = 'page_view'), '-infinity') AS products_from,
       coalesce(max(utc_date) FILTER (kind = 'ad_click'), '-infinity') AS campaigns_from,
       coalesce(max(ts) FILTER (kind = 'purchase'), '-infinity') AS sales_after,
       TIMESTAMP '2026-01-19 12:00:00' AS first_run_at
FROM {{raw_events}}
WHERE stored < TIMESTAMP '2026-01-19 12:00:00'
