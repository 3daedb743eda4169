WITH sales AS (
    SELECT event_id, ("timestamp" AT TIME ZONE 'UTC')::DATE AS date_key, price
    FROM raw_purchase
    QUALIFY event_id IS NULL
         OR row_number() OVER (PARTITION BY event_id ORDER BY stored_at DESC, "timestamp" DESC, price DESC) = 1
),
refunds AS (
    SELECT purchase_event_id AS event_id, ("timestamp" AT TIME ZONE 'UTC')::DATE AS date_key, coalesce(amount, 0) AS paid
    FROM raw_refund
    QUALIFY row_number() OVER (
        PARTITION BY refund_id ORDER BY stored_at DESC, "timestamp" DESC, amount DESC, purchase_event_id DESC) = 1
),
entries AS (
    SELECT date_key, 1 AS sale, price, (SELECT sum(paid) FROM refunds r WHERE r.event_id = s.event_id) AS refunded
    FROM sales s
    UNION ALL BY NAME
    SELECT date_key, paid, if(EXISTS (FROM sales s WHERE s.event_id = r.event_id), 0, paid) AS unmatched
    FROM refunds r
)
SELECT date_key, count(sale) AS order_count, count(refunded) AS refunded_orders,
       round(coalesce(sum(price), 0), 6) AS gross_revenue,
       round(coalesce(sum(refunded), 0), 6) AS refunded_amount,
       gross_revenue - refunded_amount AS net_revenue,
       round(coalesce(sum(paid), 0), 6) AS refunds_paid,
       round(coalesce(sum(unmatched), 0), 6) AS unmatched_amount
FROM entries
GROUP BY date_key
