WITH events AS (SELECT *, stored::DATE AS arrival FROM {{raw_events}}),
earlier AS (
    SELECT nights.arrival, max(utc_date) AS any_date,
           max(utc_date) FILTER (kind = 'page_view') AS view_date,
           max(utc_date) FILTER (kind = 'ad_click') AS click_date,
           max(ts) FILTER (kind = 'purchase') AS purchase_time
    FROM (SELECT DISTINCT arrival FROM events) nights JOIN events ON events.arrival < nights.arrival
    GROUP BY ALL
),
compared AS (FROM events JOIN earlier USING (arrival))
SELECT table_name, utc_date AS event_date, count(*) AS missed_rows,
       coalesce(sum(price) FILTER (kind = 'purchase'), 0) AS missed_revenue
FROM (
    SELECT 'fct_user_sessions' AS table_name, * FROM compared WHERE utc_date < any_date
    UNION ALL SELECT 'fct_daily_product_performance', * FROM compared WHERE kind != 'ad_click' AND utc_date < view_date
    UNION ALL SELECT 'fct_ad_campaigns', * FROM compared WHERE kind = 'ad_click' AND utc_date < click_date
    UNION ALL SELECT 'fct_sales_transactions', * FROM compared WHERE kind = 'purchase' AND ts <= purchase_time
)
GROUP BY ALL
