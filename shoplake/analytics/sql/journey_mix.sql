SELECT started_at::DATE AS visit_date,
       count(*) AS visits,
       avg((journey_type = 'purchase')::INT) AS purchase_share,
       avg((journey_type = 'cart_abandon')::INT) AS cart_abandon_share,
       avg((journey_type = 'browse')::INT) AS browse_share,
       avg((journey_type = 'ad_click_only')::INT) AS ad_click_only_share,
       avg(from_ad::INT) AS from_ad_share,
       avg(spans_midnight::INT) AS overnight_share
FROM {{visit_facts}}
GROUP BY visit_date
