WITH held AS (
    SELECT DISTINCT user_id, product_id FROM {{raw_events}}
    WHERE kind IN ('add_to_cart', 'purchase') AND user_id IS NOT NULL AND product_id IS NOT NULL
),
sizes AS (SELECT count(DISTINCT user_id) AS n, greatest(4, (n + 999) // 1000) AS needed FROM held),
pairs AS (
    SELECT a.user_id, [a.product_id, b.product_id] AS product_ids
    FROM held a JOIN held b ON a.user_id = b.user_id AND b.product_id > a.product_id
    QUALIFY count(*) OVER (PARTITION BY a.product_id, b.product_id) >= (SELECT needed FROM sizes)
),
triples AS (
    SELECT a.user_id, list_append(a.product_ids, b.product_id) AS product_ids
    FROM pairs a JOIN held b ON a.user_id = b.user_id AND b.product_id > a.product_ids[-1]
    QUALIFY count(*) OVER (PARTITION BY a.product_ids, b.product_id) >= (SELECT needed FROM sizes)
),
quadruples AS (
    SELECT a.user_id, list_append(a.product_ids, b.product_id) AS product_ids
    FROM triples a JOIN held b ON a.user_id = b.user_id AND b.product_id > a.product_ids[-1]
    QUALIFY count(*) OVER (PARTITION BY a.product_ids, b.product_id) >= (SELECT needed FROM sizes)
)
SELECT product_ids, len(product_ids)::INT AS set_size, count(*) AS baskets, count(*) / (SELECT n FROM sizes) AS support
FROM (FROM pairs UNION ALL FROM triples UNION ALL FROM quadruples)
GROUP BY product_ids
