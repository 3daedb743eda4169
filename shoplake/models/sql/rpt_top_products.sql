SELECT product_name, category, sum(total_purchases)::BIGINT AS units_sold, sum(daily_revenue) AS total_revenue,
       total_revenue / nullif(units_sold, 0) AS avg_price_point
FROM {{fct_daily_product_performance}}
GROUP BY product_name, category
ORDER BY total_revenue DESC
