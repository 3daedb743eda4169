WITH bursts AS (
    SELECT *, count(*) OVER (
        PARTITION BY user_id ORDER BY epoch_us(occurred_at) RANGE 59999999 PRECEDING) AS burst
    FROM (SELECT DISTINCT user_id, occurred_at, date_key FROM {{stg_page_views}} WHERE user_id IS NOT NULL)
)
SELECT user_id, date_key AS view_date, count(*) AS view_count, max(burst) AS peak_burst,
       first(occurred_at ORDER BY burst DESC, occurred_at) AS peak_at
FROM bursts
GROUP BY user_id, date_key
HAVING peak_burst >= 15
