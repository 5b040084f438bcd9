-- uses: raw_cells
SELECT tabla, fila, columna, cell AS found_text
FROM raw_cells
WHERE columna IN ('email', 'data_owner')
    AND regexp_full_match(cell, '[\pL\pN_.-]+@[\pL\pN_.-]+\.[\pL\pN_]{2,4}') IS NOT TRUE
QUALIFY row_number() OVER (PARTITION BY tabla, fila ORDER BY column_no) = 1
