WITH viewed AS (
    SELECT session_id, product_id, min(occurred_at) AS viewed_at FROM {{stg_page_views}}
    WHERE session_id IS NOT NULL AND product_id IS NOT NULL GROUP BY ALL
),
carted AS (
    SELECT session_id, product_id, min(occurred_at) FILTER (occurred_at >= viewed_at) AS carted_at
    FROM viewed LEFT JOIN {{stg_add_to_cart}} USING (session_id, product_id) GROUP BY ALL
),
bought AS (
    SELECT session_id, product_id, carted_at, min(occurred_at) FILTER (occurred_at >= carted_at) AS bought_at
    FROM carted LEFT JOIN {{stg_purchase}} USING (session_id, product_id) GROUP BY ALL
)
SELECT product_id, count(*) AS viewed_visits, count(carted_at) AS carted_visits, count(bought_at) AS bought_visits,
       carted_visits / viewed_visits AS cart_rate, bought_visits / nullif(carted_visits, 0) AS buy_rate
FROM bought
GROUP BY product_id
