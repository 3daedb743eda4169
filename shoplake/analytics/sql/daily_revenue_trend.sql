WITH days AS (
    SELECT date_key AS sale_date, count(*) AS order_count, count(DISTINCT user_id) AS buyers,
           coalesce(sum(price), 0) AS revenue
    FROM {{stg_purchase}} GROUP BY date_key
)
SELECT d.*,
       sum(e.revenue) FILTER (e.sale_date >= d.sale_date - 6) / 7 AS revenue_7d_mean,
       sum(e.revenue) AS running_revenue,
       sum(e.revenue) FILTER (e.sale_date = d.sale_date - 7) AS revenue_week_before
FROM days d JOIN days e ON e.sale_date <= d.sale_date
GROUP BY ALL
