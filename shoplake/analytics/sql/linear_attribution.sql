WITH clicks AS {{stg_ad_clicks}},
touches AS (
    SELECT DISTINCT purchase, coalesce(price, 0) AS amount, ad_source, campaign_id
    FROM (SELECT *, row_number() OVER () AS purchase FROM {{stg_purchase}}) p
    JOIN clicks c ON c.user_id = p.user_id AND c.occurred_at BETWEEN p.occurred_at - INTERVAL 168 HOURS AND p.occurred_at
)
SELECT ad_source, campaign_id, total_clicks, count(purchase) AS touched_orders,
       coalesce(sum(1 / k), 0) AS credited_orders, coalesce(sum(amount / k), 0) AS credited_revenue
FROM (SELECT ad_source, campaign_id, count(DISTINCT event_id) AS total_clicks FROM clicks GROUP BY ALL)
LEFT JOIN (SELECT *, count(*) OVER (PARTITION BY purchase) AS k FROM touches) USING (ad_source, campaign_id)
GROUP BY ALL
