WITH states AS (
    SELECT product_id, date_key, product_name, category, price
    FROM {{stg_page_views}}
    WHERE product_id IS NOT NULL AND price IS NOT NULL
    GROUP BY product_id, date_key, product_name, category, price
    QUALIFY row_number() OVER (
        PARTITION BY product_id, date_key
        ORDER BY count(*) DESC, price DESC, product_name DESC NULLS LAST, category DESC NULLS LAST) = 1
),
changes AS (
    SELECT * FROM states
    WINDOW by_day AS (PARTITION BY product_id ORDER BY date_key)
    QUALIFY lag(price) OVER by_day IS DISTINCT FROM price
        OR lag(product_name) OVER by_day IS DISTINCT FROM product_name
        OR lag(category) OVER by_day IS DISTINCT FROM category
)
SELECT product_id, (row_number() OVER by_day)::INT AS version, product_name, category, price,
       date_key AS valid_from, lead(date_key) OVER by_day AS valid_to, valid_to IS NULL AS is_current
FROM changes
WINDOW by_day AS (PARTITION BY product_id ORDER BY date_key)
