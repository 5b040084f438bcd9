-- uses: raw_cells, master_lists
SELECT tabla, fila, columna, cell AS found_text
FROM raw_cells
    SEMI JOIN master_lists AS listed_columns USING (tabla, columna)
    ANTI JOIN master_lists USING (tabla, columna, folded)
QUALIFY row_number() OVER (PARTITION BY tabla, fila ORDER BY column_no) = 1
