SELECT utc_date AS event_date, product_id,
       CASE WHEN e.price <= 0 THEN 'not_positive'
            WHEN e.price > c.price * 10 THEN 'too_high'
            WHEN e.price * 10 < c.price THEN 'too_low' END AS problem,
       count(*) AS failed_rows,
       coalesce(sum(e.price) FILTER (kind = 'purchase'), 0) AS booked_revenue
FROM {{raw_events}} e LEFT JOIN product_catalog c USING (product_id)
WHERE kind != 'ad_click' AND problem IS NOT NULL
GROUP BY ALL
