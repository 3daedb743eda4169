WITH events AS {{timely_events}}
SELECT c.session_id, c.event_id AS click_id, c.ts AS clicked_at,
       coalesce(c.ad_source, 'unknown') AS ad_source, coalesce(c.campaign_id, 'organic') AS campaign_id,
       p.event_id AS transaction_id, p.ts AS purchased_at, p.price AS revenue
FROM events c JOIN events p ON p.session_id = c.session_id AND p.ts BETWEEN c.ts AND c.ts + INTERVAL 60 MINUTES
WHERE c.kind = 'ad_click' AND p.kind = 'purchase'
