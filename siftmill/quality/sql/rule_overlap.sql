-- uses: raw_rows, rule_failures
SELECT tabla, failed_rules, count(*) AS row_count, min(fila) AS first_fila
FROM (
    SELECT tabla, fila, coalesce(string_agg(regla, '+' ORDER BY paso), 'none') AS failed_rules
    FROM raw_rows LEFT JOIN rule_failures USING (tabla, fila)
    GROUP BY tabla, fila
)
GROUP BY tabla, failed_rules
