-- uses: clean_cells
SELECT
    max(cell) FILTER (WHERE columna = 'pedido_id') AS pedido_id,
    max(cell) FILTER (WHERE columna = 'cliente_id') AS cliente_id,
    max(moment::DATE) FILTER (WHERE columna = 'fecha_pedido') AS fecha_pedido,
    max(moment::DATE) FILTER (WHERE columna = 'fecha_entrega') AS fecha_entrega,
    max(cell) FILTER (WHERE columna = 'estado') AS estado,
    max(cell) FILTER (WHERE columna = 'canal') AS canal,
    max(cell) FILTER (WHERE columna = 'metodo_pago') AS metodo_pago,
    max(cell) FILTER (WHERE columna = 'pais_envio') AS pais_envio,
    max(amount) FILTER (WHERE columna = 'total_bruto') AS total_bruto,
    (max(amount) FILTER (WHERE columna = 'descuento_pct'))::DECIMAL(5, 2) AS descuento_pct,
    max(amount) FILTER (WHERE columna = 'total_neto') AS total_neto
FROM clean_cells
WHERE tabla = 'pedidos'
GROUP BY fila
