-- uses: apply_rule_chain
SELECT tabla, regla,
    (row_number() OVER (stratum ORDER BY sha256(tabla || ':' || fila), fila))::INT AS draw_no,
    fila, columna, count(*) OVER stratum AS stratum_rows
FROM apply_rule_chain
WHERE regla IS NOT NULL
WINDOW stratum AS (PARTITION BY tabla, regla)
QUALIFY draw_no <= 20
