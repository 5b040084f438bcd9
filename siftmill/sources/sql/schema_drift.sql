-- uses: source_columns
WITH headers AS (
    SELECT archivo_id, archivo, list_filter(
        regexp_split_to_array(regexp_replace(contenido, '^\x{FEFF}', ''), '\r?\n'),
        lambda line: line <> '')[1] AS header
    FROM archivos_pedidos
), mentions AS (
    SELECT archivo_id, archivo, false AS expected,
        regexp_replace(unnest(string_split(header, ',')), '^"(.*)"$', '\1') AS columna
    FROM headers
    UNION ALL
    SELECT archivo_id, archivo, true, columna FROM headers JOIN source_columns ON tabla = 'pedidos'
)
SELECT archivo_id, columna, archivo,
    CASE
        WHEN NOT bool_or(expected) THEN 'unexpected'
        WHEN bool_and(expected) THEN 'absent'
        WHEN count(*) > 2 THEN 'repeated'
    END AS finding,
    count_if(NOT expected)::INT AS occurrences
FROM mentions
GROUP BY archivo_id, columna, archivo
HAVING finding IS NOT NULL
