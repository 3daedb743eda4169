WITH letters AS (SELECT 'abcdefghijklmnopqrstuvwxyz' AS small, upper(small) AS big),
winners AS (
    SELECT * REPLACE (nullif(translate(trim(session_id, ' '), big, small), '') AS session_id,
                      nullif(translate(trim(user_id, ' '), big, small), '') AS user_id,
                      nullif(translate(trim(product_id, ' '), big, small), '') AS product_id,
                      translate(trim(device, ' '), big, small) AS device,
                      translate(trim(location, ' '), small, big) AS location)
    FROM letters, (
        SELECT *, count(*) OVER (PARTITION BY kind, event_id) AS copies
        FROM {{raw_events}}
        WHERE event_id != ''
        QUALIFY row_number() OVER (
            PARTITION BY kind, event_id
            ORDER BY stored DESC, event_type DESC, session_id DESC, user_id DESC, ts DESC, device DESC, location DESC,
                     product_id DESC, product_name DESC, category DESC, price DESC, ad_source DESC, campaign_id DESC) = 1
    )
)
SELECT kind AS event_type, event_id, session_id, user_id, ts AS occurred_at, utc_date AS date_key,
       if(device IN ('mobile', 'desktop', 'tablet'), device, NULL) AS device,
       if(location IN ('US', 'UK', 'DE', 'FR', 'JP', 'CA'), location, NULL) AS location,
       w.product_id,
       if(c.product_id IS NULL, w.product_name, c.product_name) AS product_name,
       if(c.product_id IS NULL, w.category, c.category) AS category,
       if(isfinite(w.price) AND w.price > 0, w.price, NULL) AS price,
       ad_source, campaign_id, copies
FROM winners w LEFT JOIN product_catalog c ON w.product_id = c.product_id
