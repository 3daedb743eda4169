WITH costs AS (
    SELECT coalesce(ad_source, 'unknown') AS ad_source, coalesce(campaign_id, 'organic') AS campaign_id, sum(cost) AS cost
    FROM ad_spend
    GROUP BY 1, 2
)
SELECT ad_source, campaign_id, coalesce(total_clicks, 0) AS total_clicks,
       coalesce(orders, 0) AS attributed_orders,
       round(coalesce(revenue, 0), 6) AS attributed_revenue,
       round(coalesce(cost, 0), 6) AS total_cost,
       attributed_revenue - total_cost AS profit,
       CASE WHEN total_cost > 0 THEN profit / total_cost END AS roi,
       total_cost / nullif(attributed_orders, 0) AS cost_per_order
FROM {{campaign_returns}} FULL JOIN costs USING (ad_source, campaign_id)
