SELECT (failed_at AT TIME ZONE 'UTC')::DATE AS failed_date, split_part("error", ':', 1) AS error_kind,
       count(*) AS records, count(DISTINCT payload) AS distinct_payloads, max(length(payload))::INT AS longest_payload,
       first(record_id ORDER BY failed_at, record_id) AS example_record_id
FROM quarantine_records
GROUP BY ALL
