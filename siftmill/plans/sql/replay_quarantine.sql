-- uses: valid_order_versions, clean_orders
SELECT fixed.* EXCLUDE (seen), arrived.fila, fixed.pais_envio <> arrived.pais_envio AS repaired,
    EXISTS (FROM pedidos WHERE pedido_id = arrived.pedido_id AND fila < arrived.fila) AS later_copy
FROM valid_order_versions AS fixed JOIN pedidos AS arrived ON arrived.fila = fixed.seen.fila
WHERE seen.origin = 'repair' AND fixed.pedido_id NOT IN (SELECT pedido_id FROM clean_orders)
QUALIFY row_number() OVER (PARTITION BY fixed.pedido_id ORDER BY arrived.fila) = 1
