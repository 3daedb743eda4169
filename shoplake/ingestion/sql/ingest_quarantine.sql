SELECT message_id,
       strftime(published, '%Y') AS "year", strftime(published, '%m') AS "month", strftime(published, '%d') AS "day",
       verdict AS reason,
       CASE verdict WHEN 'undecodable' THEN 'Data is not base64 of UTF-8 text'
                    WHEN 'not_object' THEN 'Text is not exactly one JSON object'
                    WHEN 'missing_field' THEN 'Missing ''timestamp'' or ''event_type'''
                    ELSE 'Field ''timestamp'' is not an ISO 8601 date or time' END AS "error",
       coalesce(text, 'Unknown payload') AS payload
FROM {{judged_messages}}
WHERE verdict != 'accepted'
