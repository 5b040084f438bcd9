-- uses: clean_products, clean_orders, clean_order_lines
SELECT producto_id, stock_disponible, coalesce(sum(cantidad), 0)::BIGINT AS units_90d,
    90::BIGINT * greatest(stock_disponible, 0) / sum(cantidad) AS cover_days,
    coalesce(cover_days < 30, false) AS needs_restock
FROM clean_products LEFT JOIN (
    SELECT producto_id, cantidad
    FROM clean_order_lines JOIN clean_orders USING (pedido_id)
    WHERE cantidad > 0 AND fecha_pedido BETWEEN '2024-10-17' AND '2025-01-14'
) USING (producto_id)
GROUP BY producto_id, stock_disponible
