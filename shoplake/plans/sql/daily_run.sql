WITH sessions AS {{inc_user_sessions}},
products AS {{inc_daily_product_performance}},
sales AS {{inc_sales_transactions}},
campaigns AS {{inc_ad_campaigns}}
SELECT * FROM {{control_totals}}
