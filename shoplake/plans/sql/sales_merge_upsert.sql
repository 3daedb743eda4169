SELECT event_id AS transaction_id, user_id, ts AS transaction_time, product_name, price AS revenue, location,
       min(stored) OVER (PARTITION BY event_id) AS first_stored_at, stored AS updated_at
FROM {{raw_events}}
WHERE kind = 'purchase' AND event_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY event_id
    ORDER BY stored DESC, ts DESC, price DESC, user_id DESC, product_name DESC, location DESC) = 1
