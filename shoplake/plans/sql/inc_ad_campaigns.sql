WITH raw_ad_click AS (
    SELECT e.* EXCLUDE (kind, ts, utc_date, stored)
    FROM {{raw_events}} e JOIN {{first_run_cutoffs}} ON stored < first_run_at OR utc_date >= campaigns_from
    WHERE kind = 'ad_click'
)
SELECT * FROM {{fct_ad_campaigns}}
