SELECT event_id AS transaction_id, fields['user_id'] AS user_id, occurred_at AS transaction_time,
       fields['product_name'] AS product_name, price AS revenue, fields['location'] AS location, message_id
FROM {{judged_messages}}
WHERE event_type = 'purchase'
QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY published DESC, message_id DESC) = 1
