WITH events AS (SELECT * FROM {{timely_events}} WHERE user_id IS NOT NULL AND product_id IS NOT NULL)
SELECT DISTINCT user_id, product_id, ts AS added_at, ts + INTERVAL 60 MINUTES AS due_at
FROM events a
WHERE kind = 'add_to_cart' AND NOT EXISTS (
    FROM events p
    WHERE p.kind = 'purchase' AND p.user_id = a.user_id AND p.product_id = a.product_id
      AND p.ts BETWEEN a.ts AND a.ts + INTERVAL 60 MINUTES)
