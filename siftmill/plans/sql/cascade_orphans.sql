-- uses: raw_rows, clean_customers, clean_products, clean_orders, clean_order_lines, clean_events
WITH remaining_orders AS (
    FROM clean_orders SEMI JOIN clean_customers USING (cliente_id)
), withdrawn(tabla, row_key, fk_column, parent_key) AS (
    SELECT 'pedidos', pedido_id, 'cliente_id', cliente_id
    FROM clean_orders ANTI JOIN clean_customers USING (cliente_id)
    UNION ALL
    SELECT 'eventos', evento_id, 'cliente_id', cliente_id
    FROM clean_events ANTI JOIN clean_customers USING (cliente_id)
    WHERE cliente_id IS NOT NULL
    UNION ALL
    SELECT 'detalle_pedidos', item_id, 'pedido_id', pedido_id
    FROM clean_order_lines ANTI JOIN remaining_orders USING (pedido_id)
    UNION ALL
    SELECT 'detalle_pedidos', item_id, 'producto_id', producto_id
    FROM clean_order_lines
        SEMI JOIN remaining_orders USING (pedido_id)
        ANTI JOIN clean_products USING (producto_id)
)
SELECT *,
    CASE
        WHEN fk_column = 'pedido_id' AND parent_key IN (SELECT pedido_id FROM clean_orders)
            THEN 'parent_withdrawn'
        WHEN EXISTS (FROM raw_rows WHERE key_column = fk_column AND raw_rows.row_key = parent_key)
            THEN 'parent_quarantined'
        ELSE 'parent_unknown'
    END AS cause
FROM withdrawn
