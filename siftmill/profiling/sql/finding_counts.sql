-- The number of findings of each plausibility check in each column that it applies to.
-- uses: source_columns, check_numeric_anomalies, check_chronology, check_money_coherence
WITH applied AS (
    SELECT tabla, columna, unnest([
        CASE WHEN is_number_column THEN 'negative' END,
        CASE WHEN columna = 'descuento_pct' THEN 'discount_over_1' END,
        CASE WHEN columna = 'stock_disponible' THEN 'zero_stock' END,
        CASE WHEN declared_type IN ('date', 'timestamp') THEN 'future' END,
        CASE WHEN columna IN ('fecha_entrega', 'fecha_consentimiento') THEN 'out_of_order' END,
        CASE WHEN columna IN ('total_neto', 'subtotal', 'costo') THEN 'money' END]) AS check_name
    FROM source_columns
), found AS (
    SELECT tabla, columna, check_name, fila FROM check_numeric_anomalies
    UNION ALL SELECT tabla, columna, check_name, fila FROM check_chronology
    UNION ALL SELECT tabla, columna, 'money', fila FROM check_money_coherence
)
SELECT tabla, check_name, columna, count(fila) AS findings
FROM applied LEFT JOIN found USING (tabla, columna, check_name)
WHERE check_name IS NOT NULL
GROUP BY ALL
