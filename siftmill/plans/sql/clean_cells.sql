-- The cells of the raw rows that fail no rule.
-- uses: raw_cells, rule_failures
FROM raw_cells ANTI JOIN rule_failures USING (tabla, fila)
