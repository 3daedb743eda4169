WITH users AS (
    SELECT date_trunc('week', min(ts))::DATE AS cohort_week,
           min(ts) FILTER (kind = 'ad_click') IS NOT DISTINCT FROM min(ts) AS via_ad,
           date_sub('second', min(ts), min(ts) FILTER (kind = 'purchase')) AS wait
    FROM {{raw_events}} WHERE user_id IS NOT NULL GROUP BY user_id
)
SELECT cohort_week, via_ad, count(*) AS user_count, count(wait) AS buyers,
       list(wait ORDER BY wait NULLS LAST)[(buyers + 1) // 2] AS median_seconds,
       list(wait ORDER BY wait NULLS LAST)[(9 * buyers + 9) // 10] AS p90_seconds
FROM users
GROUP BY cohort_week, via_ad
