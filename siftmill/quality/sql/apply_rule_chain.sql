-- uses: raw_rows, rule_failures
SELECT tabla, fila, arg_min(regla, paso) AS regla, arg_min(columna, paso) AS columna
FROM raw_rows LEFT JOIN rule_failures USING (tabla, fila)
GROUP BY tabla, fila
