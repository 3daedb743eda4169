WITH events AS (
    SELECT *, date_trunc('week', min(ts) OVER (PARTITION BY user_id))::DATE AS cohort_week
    FROM {{raw_events}} WHERE user_id IS NOT NULL
),
cohorts AS (SELECT cohort_week, count(DISTINCT user_id) AS cohort_size FROM events GROUP BY cohort_week)
SELECT cohort_week, ((utc_date - cohort_week) // 7)::INT AS weeks_since, cohort_size,
       count(DISTINCT user_id) AS active_users, active_users / cohort_size AS retention,
       coalesce(sum(price) FILTER (kind = 'purchase'), 0) AS revenue
FROM events JOIN cohorts USING (cohort_week)
GROUP BY cohort_week, weeks_since, cohort_size
