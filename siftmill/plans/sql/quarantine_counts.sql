-- The quarantine's index, without the paths of the evidence.
-- uses: quarantined_rows
SELECT upper(tabla) AS tabla, regla AS regla_incumplida,
    string_agg(DISTINCT columna, ',' ORDER BY columna) AS campo_detectado,
    count(*) AS cantidad_rechazados
FROM quarantined_rows
GROUP BY ALL
