-- uses: clean_cells
SELECT
    max(cell) FILTER (WHERE columna = 'item_id') AS item_id,
    max(cell) FILTER (WHERE columna = 'pedido_id') AS pedido_id,
    max(cell) FILTER (WHERE columna = 'producto_id') AS producto_id,
    max(whole) FILTER (WHERE columna = 'cantidad') AS cantidad,
    (max(amount) FILTER (WHERE columna = 'precio_unitario'))::DECIMAL(12, 2) AS precio_unitario,
    (max(amount) FILTER (WHERE columna = 'descuento_pct'))::DECIMAL(5, 2) AS descuento_pct,
    max(amount) FILTER (WHERE columna = 'subtotal') AS subtotal
FROM clean_cells
WHERE tabla = 'detalle_pedidos'
GROUP BY fila
