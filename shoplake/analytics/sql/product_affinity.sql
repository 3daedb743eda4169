WITH viewed AS (
    SELECT *, count(*) OVER (PARTITION BY product_id) AS viewers
    FROM (SELECT DISTINCT user_id, product_id FROM raw_page_view WHERE user_id IS NOT NULL AND product_id IS NOT NULL)
)
SELECT a.product_id,
       (row_number() OVER (PARTITION BY a.product_id ORDER BY count(*) DESC, b.product_id))::INT AS affinity_rank,
       b.product_id AS other_product_id,
       count(*) AS shared_users,
       count(*) * (SELECT count(DISTINCT user_id) FROM viewed) / (a.viewers * b.viewers) AS lift
FROM viewed a JOIN viewed b ON a.user_id = b.user_id AND a.product_id != b.product_id
GROUP BY a.product_id, b.product_id, a.viewers, b.viewers
HAVING count(*) >= 2
QUALIFY affinity_rank <= 10
