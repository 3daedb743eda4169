SELECT message_id, verdict, event_type, event_id, folder_date, occurred_at FROM {{judged_messages}}
