SELECT event_id, event_type, session_id, user_id, ts AS "timestamp", device, location, product_id, product_name,
       category, price, ad_source, campaign_id, year, month, day
FROM {{raw_events}}
UNION ALL BY NAME
SELECT unnest(['ad_click', 'page_view', 'add_to_cart', 'purchase']) AS event_type,
       '00000000-0000-0000-0000-000000000000' AS event_id, 'system_init' AS user_id,
       TIMESTAMP '2000-01-01' AS "timestamp", 'system' AS device, 'US' AS location, 0::DOUBLE AS price,
       2000 AS "year", 1 AS "month", 1 AS "day"
