-- uses: raw_rows
SELECT tabla, fila, key_column AS columna, row_key AS found_text
FROM raw_rows
WHERE regexp_full_match(row_key, '[A-Z]{3,4}-\p{Nd}+') IS NOT TRUE
