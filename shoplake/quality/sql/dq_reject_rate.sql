SELECT published::DATE AS publish_date,
       count(*) AS deliveries,
       count(*) FILTER (verdict != 'accepted') AS rejected,
       count(*) FILTER (verdict = 'missing_field') AS missing_field,
       rejected / deliveries AS reject_rate,
       100 * rejected > deliveries AS above_expected
FROM {{judged_messages}}
GROUP BY publish_date
