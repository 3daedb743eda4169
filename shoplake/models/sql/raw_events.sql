-- Every raw row with its table's type, and its times as plain UTC.
SELECT *,
       "timestamp" AT TIME ZONE 'UTC' AS ts,
       ("timestamp" AT TIME ZONE 'UTC')::DATE AS utc_date,
       stored_at AT TIME ZONE 'UTC' AS stored
FROM (
    SELECT 'ad_click' AS kind, * FROM raw_ad_click
    UNION ALL SELECT 'page_view', * FROM raw_page_view
    UNION ALL SELECT 'add_to_cart', * FROM raw_add_to_cart
    UNION ALL SELECT 'purchase', * FROM raw_purchase
)
