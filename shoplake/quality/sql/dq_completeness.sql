WITH required AS (
    SELECT kind, unnest(['event_id', 'event_type', 'session_id', 'user_id', 'timestamp', 'device', 'location']
        || if(kind = 'ad_click', [], ['product_id', 'product_name', 'category', 'price'])) AS column_name
    FROM unnest(['ad_click', 'page_view', 'add_to_cart', 'purchase']) AS kinds (kind)
),
cells AS (
    FROM (SELECT COLUMNS(*)::TEXT FROM {{raw_events}})
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (kind))))
)
SELECT 'raw_' || kind AS table_name, column_name, count(cells.kind) AS total_rows,
       total_rows - count(cell) AS null_rows, count(*) FILTER (cell = '') AS empty_rows,
       (null_rows + empty_rows) / nullif(total_rows, 0) AS missing_rate
FROM required LEFT JOIN cells USING (kind, column_name)
GROUP BY kind, column_name
