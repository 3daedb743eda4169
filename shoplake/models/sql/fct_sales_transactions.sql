SELECT event_id AS transaction_id, user_id, ts AS transaction_time, product_name, price AS revenue, location
FROM {{raw_events}}
WHERE kind = 'purchase'
