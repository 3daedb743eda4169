WITH texts AS (
    SELECT message_id,
           publish_time AT TIME ZONE 'UTC' AS published,
           CASE WHEN regexp_full_match(data, '([A-Za-z0-9+/]{4})*([A-Za-z0-9+/]{2}==|[A-Za-z0-9+/]{3}=)?')
                THEN try(decode(from_base64(data))) END AS text
    FROM topic_messages
)
SELECT * FROM {{judged_texts}}
