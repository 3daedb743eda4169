WITH events AS {{raw_events}}
SELECT 'raw_' || kind AS table_name, column_name, bad_value, count(*) AS failed_rows, min(stored) AS first_stored_at
FROM (
    SELECT kind, stored, 'event_type' AS column_name, event_type AS bad_value FROM events
    WHERE event_type NOT IN ('ad_click', 'page_view', 'add_to_cart', 'purchase')
    UNION ALL SELECT kind, stored, 'device', device FROM events WHERE device NOT IN ('mobile', 'desktop', 'tablet')
    UNION ALL SELECT kind, stored, 'location', location FROM events
    WHERE location NOT IN ('US', 'UK', 'DE', 'FR', 'JP', 'CA')
)
GROUP BY ALL
