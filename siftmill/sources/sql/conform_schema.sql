-- uses: raw_cells, source_columns
SELECT tabla, columna, declared_type,
    count(fila) FILTER (WHERE CASE
        WHEN declared_type IN ('date', 'timestamp') THEN moment IS NOT NULL
        WHEN declared_type = 'boolean' THEN flag IS NOT NULL
        WHEN declared_type = 'int' THEN whole IS NOT NULL
        ELSE amount IS NOT NULL END) AS typed_cells,
    count(fila) - count(cell) AS missing_cells,
    count(cell) - typed_cells AS lost_cells
FROM source_columns LEFT JOIN raw_cells USING (tabla, columna, declared_type)
WHERE declared_type IS NOT NULL
GROUP BY tabla, columna, declared_type
