WITH events AS {{raw_events}},
viewed AS (
    SELECT utc_date AS date_key, location, product_id, product_name, category, count(*) AS total_views
    FROM events WHERE kind = 'page_view' GROUP BY ALL
)
SELECT *, nullif(total_purchases, 0) / total_views AS view_to_purchase_rate
FROM (
    SELECT viewed.*,
           count(*) FILTER (kind = 'add_to_cart') AS total_adds,
           count(*) FILTER (kind = 'purchase') AS total_purchases,
           coalesce(sum(price) FILTER (kind = 'purchase'), 0) AS daily_revenue
    FROM viewed
    LEFT JOIN events e ON e.utc_date = date_key AND e.location = viewed.location AND e.product_id = viewed.product_id
    GROUP BY ALL
)
