-- The events that were stored at most 24 hours after they happened.
SELECT * FROM {{raw_events}} WHERE stored <= ts + INTERVAL 24 HOURS
