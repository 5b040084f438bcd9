-- The exact figures that the active-customer sketches estimate.
-- uses: clean_events
WITH activity AS (
    SELECT cliente_id, timestamp_evento::DATE AS happened
    FROM clean_events
    WHERE cliente_id IS NOT NULL AND timestamp_evento IS NOT NULL
)
SELECT activity_day, count(*) FILTER (WHERE happened = activity_day) AS event_count,
    count(DISTINCT cliente_id) FILTER (WHERE happened = activity_day) AS active_1d,
    count(DISTINCT cliente_id) FILTER (WHERE happened > activity_day - 7) AS active_7d,
    count(DISTINCT cliente_id) AS active_30d
FROM (SELECT DISTINCT happened AS activity_day FROM activity)
    JOIN activity ON happened BETWEEN activity_day - 29 AND activity_day
GROUP BY activity_day
