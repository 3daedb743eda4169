SELECT kind AS folder_type, event_id, event_type, session_id, user_id, ts AS "timestamp", device, location,
       product_id, product_name, category, price, ad_source, campaign_id, year, month, day, stored AS stored_at
FROM {{raw_events}}
QUALIFY row_number() OVER (
    PARTITION BY kind, year, month, day, coalesce(event_id, 'unknown')
    ORDER BY stored DESC, event_id DESC, event_type DESC, session_id DESC, user_id DESC, ts DESC, device DESC,
             location DESC, product_id DESC, product_name DESC, category DESC, price DESC, ad_source DESC,
             campaign_id DESC) = 1
