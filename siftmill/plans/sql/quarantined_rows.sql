-- The quarantine, without the free wording of its reasons.
-- uses: raw_rows, apply_rule_chain
SELECT tabla, fila, row_key, regla, columna
FROM apply_rule_chain JOIN raw_rows USING (tabla, fila)
WHERE regla IS NOT NULL
