-- uses: clean_customers, clean_orders, clean_events
SELECT cliente_id, fecha_consentimiento, count(pedido_id) AS uncovered_orders,
    count(evento_id) AS uncovered_events, min(happened) AS first_uncovered
FROM clean_customers JOIN (
    SELECT cliente_id, pedido_id, fecha_pedido AS happened FROM clean_orders
    UNION ALL BY NAME
    SELECT cliente_id, evento_id, timestamp_evento::DATE AS happened FROM clean_events
) USING (cliente_id)
WHERE fecha_consentimiento IS NULL OR happened < fecha_consentimiento
GROUP BY cliente_id, fecha_consentimiento
