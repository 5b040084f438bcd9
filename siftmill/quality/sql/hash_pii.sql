-- uses: raw_cells
FROM (
    SELECT fila, columna,
        CASE WHEN column_no = 1 OR lower(cell) = 'n/a' THEN cell ELSE sha256(folded) END AS shown
    FROM raw_cells
    WHERE tabla = 'clientes'
) PIVOT (max(shown) FOR columna IN ('cliente_id', 'nombre', 'apellido', 'email'))
