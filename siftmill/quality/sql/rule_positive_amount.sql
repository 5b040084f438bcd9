-- uses: raw_cells
SELECT tabla, fila, columna, cell AS found_text
FROM raw_cells
WHERE declared_type IN ('decimal(12,2)', 'decimal(14,2)') AND (number > 0) IS NOT TRUE
QUALIFY row_number() OVER (PARTITION BY tabla, fila ORDER BY column_no) = 1
