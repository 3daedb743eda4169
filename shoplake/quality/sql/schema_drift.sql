WITH seen AS (
    SELECT published, field.key AS field_name,
           CASE WHEN field.value = 'VARCHAR' THEN 'string'
                WHEN field.value IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN 'number' ELSE lower(field.value) END AS json_type
    FROM (SELECT published, unnest(map_entries(types)) AS field FROM {{judged_messages}} WHERE verdict = 'accepted')
)
SELECT field_name, json_type,
       CASE WHEN field_name NOT IN ('event_id', 'event_type', 'session_id', 'user_id', 'timestamp', 'device',
                'location', 'product_id', 'product_name', 'category', 'price', 'ad_source', 'campaign_id')
                THEN 'unknown_field'
            WHEN json_type = 'null' OR json_type = if(field_name = 'price', 'number', 'string') THEN 'ok'
            ELSE 'wrong_type' END AS status,
       count(*) AS deliveries, min(published) AS first_published, max(published) AS last_published
FROM seen
GROUP BY field_name, json_type
