-- uses: raw_cells
SELECT tabla, fila, columna, 'future' AS problem, moment AS found_at
FROM raw_cells
WHERE declared_type IN ('date', 'timestamp') AND moment > TIMESTAMP '2025-01-15'
QUALIFY row_number() OVER (PARTITION BY tabla, fila ORDER BY column_no) = 1
