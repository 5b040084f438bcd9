-- uses: raw_cells, column_entries
SELECT tabla, fila, columna,
    regexp_matches(cell, '[a-zA-Z0-9._%+-]+@[a-zA-Z0-9.-]+\.[a-zA-Z]{2,}') AS has_email,
    regexp_matches(cell, '(^|[^\pL\pN_])\p{Nd}{7,15}($|[^\pL\pN_])') AS has_number
FROM raw_cells ANTI JOIN (FROM column_entries WHERE is_personal) USING (tabla, columna)
WHERE declared_type IS NULL AND columna <> 'data_owner' AND NOT ends_with(columna, '_id')
    AND (has_email OR has_number)
