-- Every rule that a raw row fails when the rules are tried one by one.
-- uses: raw_rows, rule_not_null, rule_email_format, rule_positive_amount, rule_valid_dates
-- uses: rule_allowed_values, rule_id_format, dated_rows
SELECT tabla, fila, 1 AS paso, 'R1' AS regla, key_column AS columna FROM raw_rows WHERE copy_no > 1
UNION ALL SELECT tabla, fila, 2, 'R2', columna FROM rule_not_null
UNION ALL SELECT tabla, fila, 3, 'R3', columna FROM rule_email_format
UNION ALL SELECT tabla, fila, 4, 'R4', columna FROM rule_positive_amount
UNION ALL SELECT tabla, fila, 5, 'R5', columna FROM rule_valid_dates
UNION ALL SELECT tabla, fila, 6, 'R6', columna FROM rule_allowed_values
UNION ALL SELECT tabla, fila, 7, 'R7', columna FROM rule_id_format
UNION ALL SELECT tabla, fila, 11, 'RETENCION', columna FROM dated_rows WHERE expired
