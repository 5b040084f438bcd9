-- uses: folded_events
WITH browsing AS (
    SELECT dispositivo, session_id, tipo_evento AS kind, timestamp_evento AS moment,
        min(moment) FILTER (WHERE kind IN ('page_view', 'view', 'search', 'click'))
            OVER (PARTITION BY dispositivo, session_id) AS browsed_at
    FROM folded_events
    WHERE timestamp_evento IS NOT NULL
), carting AS (
    SELECT *, min(moment) FILTER (WHERE kind = 'add_to_cart' AND moment >= browsed_at)
        OVER (PARTITION BY dispositivo, session_id) AS carted_at
    FROM browsing
), checking_out AS (
    SELECT *, min(moment) FILTER (WHERE kind = 'checkout' AND moment >= carted_at)
        OVER (PARTITION BY dispositivo, session_id) AS checked_out_at
    FROM carting
)
SELECT dispositivo, count(DISTINCT session_id) AS session_count,
    count(DISTINCT session_id) FILTER (WHERE browsed_at IS NOT NULL) AS browsed,
    count(DISTINCT session_id) FILTER (WHERE carted_at IS NOT NULL) AS carted,
    count(DISTINCT session_id) FILTER (WHERE checked_out_at IS NOT NULL) AS checked_out,
    count(DISTINCT session_id) FILTER (
        WHERE kind = 'purchase' AND moment >= checked_out_at) AS purchased,
    purchased / nullif(browsed, 0) AS conversion_rate
FROM checking_out
GROUP BY dispositivo
