WITH sessions AS {{fct_user_sessions}},
products AS {{fct_daily_product_performance}},
sales AS {{fct_sales_transactions}},
campaigns AS {{fct_ad_campaigns}}
SELECT * FROM {{control_totals}}
