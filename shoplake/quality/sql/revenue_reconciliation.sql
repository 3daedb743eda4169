WITH purchases AS (
    SELECT date_key, coalesce(price, 0) AS amount, (
        SELECT count(DISTINCT [v.product_name, v.category]) FROM {{stg_page_views}} v
        WHERE v.date_key = p.date_key AND v.location = p.location AND v.product_id = p.product_id) AS m
    FROM {{stg_purchase}} p
)
SELECT date_key, count(*) AS purchases,
       count(*) FILTER (m = 0) AS unmatched_purchases, count(*) FILTER (m > 1) AS multiplied_purchases,
       sum(amount) AS sales_revenue, sum(if(m > 0, m * amount, 0)) AS product_revenue,
       sum(if(m = 0, amount, 0)) AS lost_revenue, sum(if(m > 1, (m - 1) * amount, 0)) AS extra_revenue
FROM purchases
GROUP BY date_key
