-- uses: clean_events
SELECT dispositivo, avg(duracion_seg) AS promedio_segundos_sesion FROM clean_events GROUP BY ALL
