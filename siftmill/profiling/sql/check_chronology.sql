-- uses: raw_cells
SELECT tabla, fila, columna, 'future' AS check_name, moment AS found_at,
    TIMESTAMP '2025-01-15' AS compared_with
FROM raw_cells
WHERE declared_type IN ('date', 'timestamp') AND moment > compared_with
UNION ALL
SELECT tabla, fila, later.columna, 'out_of_order', later.moment, earlier.moment
FROM raw_cells AS earlier JOIN raw_cells AS later USING (tabla, fila)
WHERE earlier.columna IN ('fecha_pedido', 'fecha_registro')
    AND later.columna IN ('fecha_entrega', 'fecha_consentimiento')
    AND later.moment < earlier.moment
