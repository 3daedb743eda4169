WITH RECURSIVE events AS (SELECT * FROM {{raw_events}} WHERE user_id != ''),
present AS (SELECT DISTINCT user_id, session_id FROM events WHERE session_id != ''),
links AS (SELECT DISTINCT x.user_id AS a, y.user_id AS b FROM present x JOIN present y USING (session_id)),
reachable (user_id, other) AS (
    SELECT DISTINCT user_id, user_id FROM events
    UNION SELECT user_id, b FROM reachable JOIN links ON a = other
),
members AS (SELECT user_id, min(other) AS identity_id, count(*) AS identity_size FROM reachable GROUP BY user_id),
revenues AS (
    SELECT identity_id, coalesce(sum(price) FILTER (kind = 'purchase'), 0) AS identity_revenue
    FROM events JOIN members USING (user_id) GROUP BY identity_id
)
SELECT user_id, identity_id, identity_size, identity_revenue FROM members JOIN revenues USING (identity_id)
