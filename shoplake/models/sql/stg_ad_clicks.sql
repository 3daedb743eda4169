SELECT event_id, session_id, user_id, ts AS occurred_at, utc_date AS date_key, device, location,
       coalesce(ad_source, 'unknown') AS ad_source, coalesce(campaign_id, 'organic') AS campaign_id
FROM {{raw_events}}
WHERE kind = 'ad_click'
