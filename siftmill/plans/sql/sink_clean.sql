-- uses: raw_rows, rule_failures
SELECT tabla, fila, row_key FROM raw_rows ANTI JOIN rule_failures USING (tabla, fila)
