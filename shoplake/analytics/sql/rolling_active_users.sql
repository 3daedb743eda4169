WITH active AS (
    SELECT DISTINCT user_id, utc_date, min(utc_date) OVER (PARTITION BY user_id) AS first_date
    FROM {{raw_events}} WHERE user_id IS NOT NULL
)
SELECT activity_date,
       count(DISTINCT user_id) FILTER (utc_date = activity_date) AS daily_users,
       count(DISTINCT user_id) FILTER (utc_date >= activity_date - 6) AS weekly_users,
       count(DISTINCT user_id) AS monthly_users,
       count(DISTINCT user_id) FILTER (first_date = activity_date) AS new_users,
       daily_users / monthly_users AS stickiness
FROM (SELECT DISTINCT utc_date AS activity_date FROM active)
JOIN active ON utc_date BETWEEN activity_date - 27 AND activity_date
GROUP BY activity_date
