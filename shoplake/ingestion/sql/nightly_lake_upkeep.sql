WITH messages AS MATERIALIZED (
    SELECT *, published >= TIMESTAMP '2026-02-05 02:00:00' AS in_last_run FROM {{judged_messages}}
),
records AS (
    SELECT failed_at AT TIME ZONE 'UTC' AS failed, false AS in_last_run FROM quarantine_records
    UNION ALL
    SELECT published, in_last_run FROM messages WHERE verdict != 'accepted'
)
SELECT 'lake' AS area, event_type, year, month, day, count(*) AS line_count, coalesce(sum(price), 0) AS price_sum,
       EXISTS (FROM messages m
               WHERE in_last_run AND verdict = 'accepted' AND m.event_type = e.event_type
                 AND [year(folder_date), month(folder_date), day(folder_date)] = [e.year, e.month, e.day]
       ) AS received_messages
FROM {{lake_backlog_upsert}} e
GROUP BY event_type, year, month, day
UNION ALL
SELECT 'quarantine', NULL, year(failed)::INT, month(failed)::INT, day(failed)::INT,
       count(*) FILTER (failed > TIMESTAMP '2026-01-26 02:00:00') AS kept, 0, bool_or(in_last_run)
FROM records
GROUP BY ALL
HAVING kept > 0
