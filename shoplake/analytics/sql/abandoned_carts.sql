WITH purchases AS {{stg_purchase}}
SELECT user_id, product_id, count(*) AS open_adds, min(occurred_at) AS first_added_at, max(occurred_at) AS last_added_at,
       first(price ORDER BY occurred_at DESC, price DESC NULLS LAST) AS last_price,
       EXISTS (FROM purchases p WHERE p.user_id = a.user_id AND p.product_id = a.product_id) AS bought_before
FROM {{stg_add_to_cart}} a
WHERE user_id IS NOT NULL AND product_id IS NOT NULL AND NOT EXISTS (
    FROM purchases p WHERE p.user_id = a.user_id AND p.product_id = a.product_id AND p.occurred_at >= a.occurred_at)
GROUP BY user_id, product_id
