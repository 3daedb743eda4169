SELECT CASE WHEN verdict != 'accepted' THEN 'quarantine'
            WHEN event_type IN ('ad_click', 'page_view', 'add_to_cart', 'purchase') THEN 'table'
            ELSE 'unrouted' END AS route,
       event_type,
       count(*) AS deliveries,
       count(DISTINCT message_id) AS messages,
       count(DISTINCT (folder_date, event_id)) FILTER (verdict = 'accepted') AS stored_events
FROM {{judged_messages}}
GROUP BY ALL
