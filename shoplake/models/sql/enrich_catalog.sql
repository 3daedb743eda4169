SELECT kind AS event_type, event_id, ts AS occurred_at, e.product_id, e.price, c.product_id IS NOT NULL AS in_catalog,
       c.product_name AS catalog_name, c.category AS catalog_category, c.price AS list_price
FROM {{raw_events}} e
LEFT JOIN product_catalog c ON c.product_id = if(kind = 'ad_click', NULL, e.product_id)
