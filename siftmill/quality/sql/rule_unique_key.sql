-- uses: raw_rows
SELECT tabla, fila, row_key, kept_fila, copy_no FROM raw_rows WHERE copy_no > 1
