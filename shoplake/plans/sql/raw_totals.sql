-- Rows and price sums of the four raw tables.
SELECT table_name, row_count, coalesce(control_sum, 0) AS control_sum
FROM (
    SELECT 'raw_ad_click', count(*), sum(price) FROM raw_ad_click
    UNION ALL SELECT 'raw_page_view', count(*), sum(price) FROM raw_page_view
    UNION ALL SELECT 'raw_add_to_cart', count(*), sum(price) FROM raw_add_to_cart
    UNION ALL SELECT 'raw_purchase', count(*), sum(price) FROM raw_purchase
) totals (table_name, row_count, control_sum)
