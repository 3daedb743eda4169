SELECT location, sum(total_views)::BIGINT AS traffic, sum(daily_revenue) AS total_revenue,
       total_revenue / traffic AS revenue_per_view
FROM {{fct_daily_product_performance}}
GROUP BY location
ORDER BY total_revenue DESC
