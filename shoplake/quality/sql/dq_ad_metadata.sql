SELECT utc_date AS click_date,
       count(*) AS click_rows,
       click_rows - count(*) FILTER (ad_source != '') AS missing_source,
       click_rows - count(*) FILTER (campaign_id != '') AS missing_campaign,
       click_rows - count(*) FILTER (ad_source != '' AND campaign_id != '') AS failed_rows,
       failed_rows / click_rows AS failed_rate
FROM {{raw_events}}
WHERE kind = 'ad_click'
GROUP BY utc_date
