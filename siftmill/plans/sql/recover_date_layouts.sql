-- uses: raw_cells, table_policies, apply_rule_chain, rule_failures
WITH dates AS (
    SELECT tabla, fila, columna, cell, moment, coalesce(moment, CASE
        WHEN regexp_full_match(cell, '\d\d/\d\d/\d{4}( ([01]\d|2[0-3]):[0-5]\d:[0-5]\d)?')
            AND cell[7:10] <> '0000'
        THEN try_strptime(cell, ['%d/%m/%Y', '%d/%m/%Y %H:%M:%S']) END) AS read_as
    FROM raw_cells
    WHERE declared_type IN ('date', 'timestamp')
), failures AS (
    SELECT tabla, fila, paso, regla FROM rule_failures
    UNION ALL
    SELECT tabla, fila, 5, 'R5' FROM dates GROUP BY tabla, fila
    HAVING max(read_as) > TIMESTAMP '2025-01-15'
        OR max(read_as) FILTER (WHERE columna = 'fecha_entrega')
            < max(read_as) FILTER (WHERE columna = 'fecha_pedido')
    UNION ALL
    SELECT tabla, fila, 11, 'RETENCION' FROM dates JOIN table_policies USING (tabla)
    WHERE columna IN ('fecha_registro', 'fecha_creacion', 'fecha_pedido', 'timestamp_evento')
        AND read_as < TIMESTAMP '2025-01-15' - to_days(retencion_dias)
), afterwards AS (
    SELECT tabla, fila, arg_min(regla, paso) AS regla FROM failures GROUP BY tabla, fila
)
SELECT tabla, fila, dates.columna, cell AS found_text, read_as,
    coalesce(apply_rule_chain.regla, 'none') AS regla_before,
    coalesce(afterwards.regla, 'none') AS regla_after
FROM dates JOIN apply_rule_chain USING (tabla, fila) LEFT JOIN afterwards USING (tabla, fila)
WHERE cell IS NOT NULL AND moment IS NULL
