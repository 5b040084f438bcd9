-- uses: raw_cells
SELECT tabla, fila, first(columna ORDER BY column_no) AS columna
FROM raw_cells
WHERE cell IS NULL AND (column_no = 1 OR tabla || '.' || columna IN (
    'clientes.email', 'clientes.fecha_registro',
    'productos.nombre_producto', 'productos.precio_venta',
    'pedidos.cliente_id', 'pedidos.fecha_pedido',
    'detalle_pedidos.pedido_id', 'detalle_pedidos.producto_id',
    'eventos.session_id', 'eventos.tipo_evento', 'eventos.duracion_seg'))
GROUP BY tabla, fila
