-- Every raw row with its key, and its place among the rows of that key.
-- uses: raw_cells
SELECT tabla, fila, lote, columna AS key_column, cell AS row_key,
    min(fila) OVER copies AS kept_fila, row_number() OVER copies AS copy_no
FROM raw_cells
WHERE column_no = 1
WINDOW copies AS (PARTITION BY tabla, cell ORDER BY fila)
