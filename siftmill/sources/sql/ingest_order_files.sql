-- uses: source_columns, missing_tokens
WITH texts AS (
    SELECT archivo_id, regexp_replace(contenido, '^\x{FEFF}', '') AS body FROM archivos_pedidos
), lines AS (
    SELECT archivo_id, line, (line_no - 1)::INT AS record_no
    FROM texts,
        unnest(regexp_extract_all(body, '("[^"]*"|[^"\r\n])+')) WITH ORDINALITY AS l(line, line_no)
    WHERE regexp_full_match(body, '(("[^"]*")+|[^",\r\n]*)((,|\r?\n)(("[^"]*")+|[^",\r\n]*))*')
), fields AS (
    SELECT archivo_id, record_no, place,
        CASE WHEN field LIKE '"%' THEN replace(field[2:-3], '""', '"') ELSE field[:-2] END AS cell
    FROM lines,
        unnest(regexp_extract_all(line || ',', '("[^"]*"|[^",])*,'))
            WITH ORDINALITY AS f(field, place)
), header AS (
    SELECT archivo_id, place, columna
    FROM fields JOIN source_columns ON tabla = 'pedidos' AND columna = cell
    WHERE record_no = 0
), trusted AS (
    SELECT archivo_id FROM header GROUP BY ALL HAVING count(*) = 13 AND count(DISTINCT columna) = 13
    INTERSECT
    SELECT archivo_id FROM fields GROUP BY ALL HAVING max(place) = count_if(record_no = 0)
), named AS (
    SELECT archivo_id, record_no, columna,
        CASE WHEN cell NOT IN (FROM missing_tokens) THEN cell END AS cell
    FROM fields LEFT JOIN header USING (archivo_id, place) JOIN trusted USING (archivo_id)
    WHERE record_no > 0
)
FROM named PIVOT (max(cell) FOR columna IN ('pedido_id', 'cliente_id', 'fecha_pedido',
    'fecha_entrega', 'estado', 'canal', 'metodo_pago', 'pais_envio', 'total_bruto',
    'descuento_pct', 'total_neto', 'data_owner', 'clasificacion_dato'))
