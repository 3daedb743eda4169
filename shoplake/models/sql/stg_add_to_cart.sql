SELECT event_id, session_id, user_id, product_id, product_name, category, price, location, device,
       ts AS occurred_at, utc_date AS date_key
FROM {{raw_events}}
WHERE kind = 'add_to_cart'
