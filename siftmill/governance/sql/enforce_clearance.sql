-- uses: clean_cells, source_columns
WITH levels(clearance, level) AS (
    VALUES ('público', 1), ('interno', 2), ('confidencial', 3), ('restringido', 4)
), entries AS (
    SELECT tabla, columna, fila, coalesce(level, 4) AS level
    FROM diccionario_datos LEFT JOIN levels ON clearance
        = lower(regexp_replace(clasificacion, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g'))
), typed_columns AS (
    SELECT tabla, columna, greatest(
        coalesce((SELECT arg_min(level, fila) FROM entries WHERE tabla = c.tabla), 4),
        coalesce((SELECT max(level) FROM entries WHERE tabla = c.tabla AND columna = c.columna), 4)
    ) AS column_level
    FROM source_columns AS c
    WHERE tabla = 'clientes' OR columna NOT IN ('data_owner', 'clasificacion_dato')
), row_levels AS (
    SELECT tabla, fila, coalesce(level, 4) AS row_level
    FROM clean_cells LEFT JOIN levels ON clearance = folded
    WHERE columna = 'clasificacion_dato'
), typed_cells AS (
    SELECT tabla, columna, row_level, CASE
        WHEN columna IN ('stock_disponible', 'telefono') THEN true
        WHEN declared_type IN ('date', 'timestamp') THEN moment IS NOT NULL
        WHEN declared_type = 'boolean' THEN flag IS NOT NULL
        WHEN declared_type = 'int' THEN whole IS NOT NULL
        WHEN declared_type LIKE 'decimal%' THEN amount IS NOT NULL
        ELSE cell IS NOT NULL END AS filled
    FROM clean_cells JOIN row_levels USING (tabla, fila)
)
SELECT clearance, tabla, columna,
    count(*) FILTER (WHERE row_level <= level) AS visible_rows,
    count(*) FILTER (WHERE row_level <= level AND filled) AS filled_cells
FROM typed_columns JOIN levels ON column_level <= level LEFT JOIN typed_cells USING (tabla, columna)
GROUP BY ALL
