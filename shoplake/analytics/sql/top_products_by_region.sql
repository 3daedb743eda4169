WITH sales AS (
    SELECT date_trunc('week', date_key)::DATE AS sale_week, location, product_id,
           count(*) AS units_sold, coalesce(sum(price), 0) AS revenue
    FROM {{stg_purchase}} WHERE product_id IS NOT NULL GROUP BY ALL
)
SELECT sale_week, location,
       (row_number() OVER (market ORDER BY round(revenue, 6) DESC, product_id))::INT AS sales_rank,
       product_id, units_sold, revenue, units_sold / sum(units_sold) OVER market AS unit_share
FROM sales
WINDOW market AS (PARTITION BY sale_week, location)
QUALIFY sales_rank <= 5
