SELECT *, date_key IN (
    SELECT utc_date FROM {{raw_events}} WHERE kind != 'ad_click' AND stored >= TIMESTAMP '2026-01-26') AS rebuilt
FROM {{fct_daily_product_performance}}
