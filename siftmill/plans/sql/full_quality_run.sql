-- uses: ledger_counts
SELECT tabla, total_recibidos AS initial_rows, pasan_a_calidad AS clean_rows,
    enviados_a_cuarentena AS removed_rows,
    round(10000 * clean_rows / nullif(initial_rows, 0)) / 100 AS quality_pct,
    CASE WHEN quality_pct > 90 THEN 'Óptimo' WHEN quality_pct <= 90 THEN 'Crítico' END AS verdict
FROM ledger_counts
WHERE paso = 11
