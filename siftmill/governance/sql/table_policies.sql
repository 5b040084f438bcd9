-- Each listed table's policy: that of its first dictionary line.
SELECT tabla, retencion_dias,
    regexp_replace(clasificacion, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g') AS clasificacion
FROM diccionario_datos
QUALIFY row_number() OVER (PARTITION BY tabla ORDER BY fila) = 1
