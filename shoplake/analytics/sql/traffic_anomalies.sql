WITH views AS (SELECT date_key, date_trunc('hour', occurred_at) AS hour_start FROM {{stg_page_views}}),
hours AS (SELECT date_key + to_hours(unnest(range(24))) AS hour_start FROM (SELECT DISTINCT date_key FROM views))
SELECT hour_start,
       count(date_key) AS view_count,
       median(count(date_key)) OVER (PARTITION BY dayofweek(hour_start), hour(hour_start)) AS usual_views,
       CASE WHEN view_count > 2 * usual_views + 5 THEN 'spike'
            WHEN usual_views > 2 * view_count + 5 THEN 'drop' ELSE 'normal' END AS status
FROM hours LEFT JOIN views USING (hour_start)
GROUP BY hour_start
