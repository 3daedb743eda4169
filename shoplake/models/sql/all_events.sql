SELECT user_id, ts AS occurred_at, utc_date AS date_key, kind AS event_type, if(kind = 'purchase', price, 0) AS revenue
FROM {{raw_events}}
