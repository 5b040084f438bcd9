SELECT fila, ejecucion, tabla, regla,
    total_recibidos - pasan_a_calidad AS enviados_a_cuarentena,
    CASE WHEN total_recibidos > 0
        THEN round(10000 * enviados_a_cuarentena / total_recibidos) / 100 ELSE 0
    END AS tasa_error_pct,
    coalesce(lag(pasan_a_calidad) OVER (PARTITION BY tabla ORDER BY fila), total_recibidos)
        - pasan_a_calidad AS removed_in_step
FROM log_auditoria
WHERE ejecucion = (SELECT max(ejecucion) FROM log_auditoria)
