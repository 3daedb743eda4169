SELECT grouping(sale_week, category, location, device)::INT AS rolled_up, sale_week, category, location, device,
       count(*) AS order_count, count(DISTINCT user_id) AS buyers, coalesce(sum(price), 0) AS revenue
FROM (SELECT *, date_trunc('week', date_key)::DATE AS sale_week FROM {{stg_purchase}})
GROUP BY CUBE (sale_week, category, location, device)
HAVING count(*) > 0
