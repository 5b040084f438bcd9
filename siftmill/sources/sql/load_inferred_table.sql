-- uses: raw_cells, source_columns
SELECT tabla, columna,
    CASE
        WHEN count(cell) = 0 THEN 'string'
        WHEN bool_and(regexp_full_match(cell, ' *[+-]?\d{1,18} *')) THEN 'bigint'
        WHEN count(number) = count(cell) THEN 'double'
        WHEN count(flag) = count(cell) THEN 'boolean'
        ELSE 'string'
    END AS inferred_type,
    count(fila) AS stored_rows, count(cell) AS filled_cells
FROM source_columns LEFT JOIN raw_cells USING (tabla, columna)
GROUP BY tabla, columna
