SELECT session_date,
       avg(is_bounce::INT) AS bounce_rate,
       avg(session_duration_seconds) FILTER (is_buyer) AS avg_time_buyers,
       avg(session_duration_seconds) FILTER (NOT is_buyer) AS avg_time_browsers,
       avg(session_duration_seconds) AS avg_time_overall
FROM {{fct_user_sessions}}
GROUP BY session_date
ORDER BY session_date DESC
