-- uses: clean_events
SELECT tipo_evento, count(*) AS cantidad_interacciones FROM clean_events GROUP BY ALL
