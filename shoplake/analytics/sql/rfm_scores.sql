WITH purchases AS {{stg_purchase}},
buyers AS (
    SELECT user_id, ((SELECT max(date_key) FROM purchases) - max(date_key))::INT AS recency_days,
           count(*) AS order_count, coalesce(sum(price), 0) AS revenue
    FROM purchases WHERE user_id IS NOT NULL GROUP BY user_id
)
SELECT *,
       (1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // count(*) OVER ())::INT AS r_score,
       (1 + 5 * (rank() OVER (ORDER BY order_count) - 1) // count(*) OVER ())::INT AS f_score,
       (1 + 5 * (rank() OVER (ORDER BY round(revenue, 6)) - 1) // count(*) OVER ())::INT AS m_score
FROM buyers
