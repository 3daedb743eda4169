SELECT record_id, (failed_at AT TIME ZONE 'UTC')::DATE AS failed_date, failed_at AT TIME ZONE 'UTC' AS failed_at,
       "error", payload
FROM quarantine_records q
WHERE q.failed_at > TIMESTAMPTZ '2026-01-19 00:00:00+00'
