WITH sorted AS (
    SELECT stored::DATE AS arrival_date,
           list_sort(list(floor((epoch_us(stored) - epoch_us(ts)) * 0.000001)::BIGINT)) AS delays,
           count(*) AS n
    FROM {{raw_events}}
    GROUP BY arrival_date
)
SELECT arrival_date, delays[(n + 1) // 2] AS p50_seconds, delays[(95 * n + 99) // 100] AS p95_seconds,
       delays[(99 * n + 99) // 100] AS p99_seconds, delays[n] AS max_seconds
FROM sorted
