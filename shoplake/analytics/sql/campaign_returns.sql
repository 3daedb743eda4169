WITH clicks AS (SELECT ad_source, campaign_id, count(DISTINCT event_id) AS total_clicks FROM {{stg_ad_clicks}} GROUP BY ALL)
SELECT ad_source, campaign_id, total_clicks,
       count(won.transaction_time) AS orders,
       coalesce(sum(won.revenue), 0) AS revenue,
       coalesce(sum(won.revenue), 0) / nullif(total_clicks, 0) AS revenue_per_click
FROM clicks LEFT JOIN {{last_click_attribution}} won USING (ad_source, campaign_id)
GROUP BY ad_source, campaign_id, total_clicks
