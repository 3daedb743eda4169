WITH held AS (
    SELECT kind AS event_type, year, month, day, coalesce(e.event_id, 'unknown') AS event_id, ts, price
    FROM {{raw_events}} e
    QUALIFY row_number() OVER (
        PARTITION BY kind, year, month, day, coalesce(e.event_id, 'unknown')
        ORDER BY stored DESC, ts DESC, price DESC NULLS LAST) = 1
),
sent AS (
    SELECT event_type, year(folder_date)::INT AS "year", month(folder_date)::INT AS "month",
           day(folder_date)::INT AS "day", event_id, occurred_at AS ts, price
    FROM {{last_arrivals}}
)
SELECT event_type, year, month, day, event_id,
       coalesce(sent.ts, held.ts) AS occurred_at,
       if(sent.ts IS NULL, held.price, sent.price) AS price,
       CASE WHEN sent.ts IS NULL THEN 'kept' WHEN held.ts IS NULL THEN 'inserted' ELSE 'replaced' END AS outcome
FROM held FULL JOIN sent USING (event_type, year, month, day, event_id)
