SELECT session_id,
       count(*) FILTER (kind = 'page_view') AS page_views,
       count(*) FILTER (kind = 'add_to_cart') AS cart_adds,
       count(*) FILTER (kind = 'purchase') AS purchases,
       min(ts) FILTER (kind = 'purchase') AS first_purchase_at
FROM {{raw_events}}
WHERE session_id IS NOT NULL
GROUP BY session_id
HAVING purchases > 0 AND least(page_views, cart_adds) = 0
