-- The accepted message that wins at each lake address.
SELECT *
FROM {{judged_messages}}
WHERE verdict = 'accepted'
QUALIFY row_number() OVER (PARTITION BY event_type, folder_date, event_id ORDER BY published DESC, message_id DESC) = 1
