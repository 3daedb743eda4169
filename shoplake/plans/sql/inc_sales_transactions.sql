WITH raw_purchase AS (
    SELECT e.* EXCLUDE (kind, ts, utc_date, stored)
    FROM {{raw_events}} e JOIN {{first_run_cutoffs}} ON stored < first_run_at OR ts > sales_after
    WHERE kind = 'purchase'
)
SELECT * FROM {{fct_sales_transactions}}
