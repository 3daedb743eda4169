-- The users of whom nothing has been stored since 2025-12-22.
SELECT user_id FROM {{raw_events}} WHERE user_id != '' GROUP BY user_id HAVING max(stored) < TIMESTAMP '2025-12-22'
