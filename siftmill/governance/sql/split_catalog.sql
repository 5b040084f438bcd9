WITH lines AS (
    SELECT tabla, (row_number() OVER (PARTITION BY tabla ORDER BY fila))::INT AS line_no,
        nullif(columna, '') AS columna, nullif(tipo_dato, '') AS tipo_dato,
        nullif(descripcion, '') AS descripcion, nullif(es_pii, '') AS es_pii,
        nullif(data_owner, '') AS data_owner, retencion_dias,
        nullif(clasificacion, '') AS clasificacion, nullif(constraint_tipo, '') AS constraint_tipo
    FROM diccionario_datos
    WHERE tabla <> ''
)
SELECT lines.*, head.retencion_dias AS table_retention_days,
    regexp_replace(head.clasificacion, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g')
        AS table_classification
FROM lines JOIN lines AS head ON head.tabla = lines.tabla AND head.line_no = 1
