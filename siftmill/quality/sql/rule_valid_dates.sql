-- uses: rule_not_future, rule_date_order
FROM rule_not_future
UNION ALL
FROM rule_date_order ANTI JOIN rule_not_future USING (tabla, fila)
