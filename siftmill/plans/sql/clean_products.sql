-- uses: clean_cells
SELECT
    max(cell) FILTER (WHERE columna = 'producto_id') AS producto_id,
    max(cell) FILTER (WHERE columna = 'nombre_producto') AS nombre_producto,
    max(cell) FILTER (WHERE columna = 'categoria') AS categoria,
    max(cell) FILTER (WHERE columna = 'subcategoria') AS subcategoria,
    (max(amount) FILTER (WHERE columna = 'precio_venta'))::DECIMAL(12, 2) AS precio_venta,
    (max(amount) FILTER (WHERE columna = 'costo'))::DECIMAL(12, 2) AS costo,
    coalesce(max(whole) FILTER (WHERE columna = 'stock_disponible'), 0) AS stock_disponible,
    max(cell) FILTER (WHERE columna = 'proveedor_id') AS proveedor_id,
    max(cell) FILTER (WHERE columna = 'nombre_proveedor') AS nombre_proveedor,
    max(moment::DATE) FILTER (WHERE columna = 'fecha_creacion') AS fecha_creacion,
    max(flag) FILTER (WHERE columna = 'activo') AS activo
FROM clean_cells
WHERE tabla = 'productos'
GROUP BY fila
