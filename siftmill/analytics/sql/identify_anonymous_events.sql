-- uses: clean_events
SELECT evento_id, session_id, owner AS cliente_id, timestamp_evento < login_at AS before_login
FROM clean_events JOIN (
    SELECT session_id, any_value(cliente_id) AS owner, min(timestamp_evento) AS login_at
    FROM clean_events
    WHERE cliente_id IS NOT NULL
    GROUP BY session_id
    HAVING count(DISTINCT cliente_id) = 1
) USING (session_id)
WHERE clean_events.cliente_id IS NULL
