SELECT fields['event_id'] AS event_id, event_type, fields['session_id'] AS session_id, fields['user_id'] AS user_id,
       occurred_at AS "timestamp", fields['device'] AS device, fields['location'] AS location,
       fields['product_id'] AS product_id, fields['product_name'] AS product_name, fields['category'] AS category,
       price, fields['ad_source'] AS ad_source, fields['campaign_id'] AS campaign_id,
       year(folder_date)::INT AS "year", month(folder_date)::INT AS "month", day(folder_date)::INT AS "day"
FROM {{last_arrivals}}
WHERE event_type IN ('ad_click', 'page_view', 'add_to_cart', 'purchase')
