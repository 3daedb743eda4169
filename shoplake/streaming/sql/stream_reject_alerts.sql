SELECT date_trunc('hour', published) AS hour_start,
       count(*) AS deliveries,
       count(*) FILTER (verdict = 'undecodable') AS undecodable,
       count(*) FILTER (verdict = 'not_object') AS not_object,
       count(*) FILTER (verdict = 'missing_field') AS missing_field,
       count(*) FILTER (verdict = 'bad_timestamp') AS bad_timestamp,
       count(*) FILTER (verdict != 'accepted') >= 3 AND 20 * count(*) FILTER (verdict != 'accepted') > deliveries AS alert
FROM {{judged_messages}}
GROUP BY hour_start
