-- uses: clean_orders, folded_events
SELECT pedido_id, total_neto, evento_id, session_id, dispositivo, timestamp_evento AS touched_at
FROM clean_orders LEFT JOIN folded_events
    ON clean_orders.cliente_id = folded_events.cliente_id
    AND timestamp_evento::DATE BETWEEN fecha_pedido - 7 AND fecha_pedido
QUALIFY row_number() OVER (PARTITION BY pedido_id ORDER BY touched_at DESC, evento_id DESC) = 1
