WITH as_they_are AS (
    WITH texts AS (SELECT record_id, failed_at AT TIME ZONE 'UTC' AS failed, payload AS text FROM quarantine_records)
    SELECT *, doc IS NOT NULL AND coalesce(fields['timestamp'], '') = '' AS timeless FROM {{judged_texts}}
),
texts AS (
    SELECT record_id, timeless,
           if(timeless, regexp_replace(doc, '\}\s*$', strftime(failed, ',"timestamp":"%Y-%m-%dT%H:%M:%S.%f"}')), text)
               AS text
    FROM as_they_are
)
SELECT record_id,
       CASE WHEN verdict != 'accepted' THEN 'still_bad' WHEN timeless THEN 'repaired' ELSE 'recovered' END AS outcome,
       event_type, event_id, folder_date, occurred_at
FROM {{judged_texts}}
