SELECT date_key AS click_date, ad_source, campaign_id, location,
       count(DISTINCT event_id) AS total_clicks, count(DISTINCT user_id) AS unique_users_reached
FROM {{stg_ad_clicks}}
GROUP BY ALL
