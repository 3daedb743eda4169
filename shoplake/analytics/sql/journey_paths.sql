WITH steps AS (
    SELECT *, list_position(['ad_click', 'page_view', 'add_to_cart', 'purchase'], kind) AS stage
    FROM {{raw_events}}
    WHERE user_id IS NOT NULL
    QUALIFY kind IS DISTINCT FROM lag(kind) OVER (PARTITION BY user_id, utc_date ORDER BY ts, stage)
),
days AS (
    SELECT string_agg(kind, '>' ORDER BY ts, stage) AS path, count(*)::INT AS step_count
    FROM steps GROUP BY user_id, utc_date
)
SELECT path, step_count, count(*) AS user_days, count(*) / (SELECT count(*) FROM days) AS share
FROM days
GROUP BY path, step_count
