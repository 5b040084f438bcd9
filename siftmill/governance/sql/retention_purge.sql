-- uses: source_columns, raw_rows, dated_rows, table_policies
SELECT tabla, retencion_dias, clasificacion,
    count(fila) FILTER (WHERE expired IS NOT TRUE) AS kept_rows,
    count(fila) FILTER (WHERE expired) AS expired_rows,
    min(moment) FILTER (WHERE NOT expired) AS oldest_kept
FROM (SELECT DISTINCT tabla FROM source_columns)
    LEFT JOIN table_policies USING (tabla)
    LEFT JOIN raw_rows USING (tabla)
    LEFT JOIN dated_rows USING (tabla, fila)
GROUP BY tabla, retencion_dias, clasificacion
