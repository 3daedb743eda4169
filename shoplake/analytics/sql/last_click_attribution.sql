SELECT p.event_id AS transaction_id, p.user_id, p.occurred_at AS transaction_time, p.price AS revenue,
       c.occurred_at AS clicked_at, c.ad_source, c.campaign_id
FROM (SELECT *, row_number() OVER () AS purchase FROM {{stg_purchase}}) p
LEFT JOIN {{stg_ad_clicks}} c
    ON c.user_id = p.user_id AND c.occurred_at BETWEEN p.occurred_at - INTERVAL 168 HOURS AND p.occurred_at
QUALIFY row_number() OVER (PARTITION BY purchase ORDER BY c.occurred_at DESC, c.ad_source, c.campaign_id) = 1
