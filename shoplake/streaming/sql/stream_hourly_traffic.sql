SELECT date_trunc('hour', ts) AS hour_start, location,
       count(*) FILTER (kind = 'page_view') AS page_views, count(*) FILTER (kind = 'add_to_cart') AS cart_adds,
       count(*) FILTER (kind = 'purchase') AS purchases, count(*) FILTER (kind = 'ad_click') AS ad_clicks,
       coalesce(sum(price) FILTER (kind = 'purchase'), 0) AS revenue
FROM {{timely_events}}
GROUP BY ALL
