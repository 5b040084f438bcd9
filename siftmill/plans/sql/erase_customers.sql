-- uses: raw_cells, raw_rows, apply_rule_chain
WITH listed AS (
    SELECT row_key FROM raw_rows JOIN raw_cells USING (tabla, fila)
    WHERE tabla = 'clientes' AND copy_no = 1 AND columna = 'activo' AND NOT flag
        AND row_key IS NOT NULL
), stored AS (
    SELECT unnest(if(regla IS NULL, ['typed', 'clean'], ['quarantine'])) AS layer, tabla, fila,
        cell, coalesce(cell IN (FROM listed), false) AS erased
    FROM raw_cells JOIN apply_rule_chain USING (tabla, fila)
    WHERE raw_cells.columna = 'cliente_id'
)
SELECT layer, tabla, count(fila) AS rows_before,
    count(fila) FILTER (WHERE tabla = 'pedidos' OR NOT erased) AS rows_after,
    count(cell) FILTER (WHERE NOT erased) AS linked_rows,
    count(DISTINCT cell) FILTER (WHERE NOT erased) AS customers_left
FROM (
    FROM unnest(['typed', 'clean', 'quarantine']) AS l(layer),
        unnest(['clientes', 'pedidos', 'eventos']) AS t(tabla)
) LEFT JOIN stored USING (layer, tabla)
GROUP BY layer, tabla
