-- uses: raw_cells
SELECT tabla, fila, delivered.columna, 'before_order' AS problem, delivered.moment AS found_at
FROM raw_cells AS placed JOIN raw_cells AS delivered USING (tabla, fila)
WHERE placed.columna = 'fecha_pedido' AND delivered.columna = 'fecha_entrega'
    AND delivered.moment < placed.moment
