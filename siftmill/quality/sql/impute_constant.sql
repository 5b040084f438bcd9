-- uses: raw_cells, raw_rows
SELECT fila, row_key AS producto_id, coalesce(whole, 0) AS stock_disponible
FROM raw_cells JOIN raw_rows USING (tabla, fila)
WHERE columna = 'stock_disponible'
