-- The first dictionary entry of each existing column, and whether any entry marks it as personal.
-- uses: source_columns
SELECT * EXCLUDE (fila),
    coalesce(bool_or(upper(es_pii) = 'SÍ') OVER (PARTITION BY tabla, columna), false) AS is_personal
FROM diccionario_datos SEMI JOIN source_columns USING (tabla, columna)
QUALIFY row_number() OVER (PARTITION BY tabla, columna ORDER BY fila) = 1
