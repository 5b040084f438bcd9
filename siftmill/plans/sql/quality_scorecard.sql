SELECT ejecucion, tabla,
    first(total_recibidos ORDER BY fila) AS initial_rows,
    last(pasan_a_calidad ORDER BY fila) AS final_rows,
    initial_rows - final_rows AS removed_rows,
    last(regla ORDER BY fila) AS last_rule,
    CASE WHEN initial_rows > 0
        THEN round(10000 * greatest(final_rows, 0) / initial_rows) / 100 END AS quality_pct,
    CASE WHEN quality_pct > 90 THEN 'Óptimo' WHEN quality_pct <= 90 THEN 'Crítico' END AS verdict,
    ejecucion = max(ejecucion) OVER () AS is_latest
FROM log_auditoria
GROUP BY ejecucion, tabla
