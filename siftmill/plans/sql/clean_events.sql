-- uses: clean_cells
SELECT
    max(cell) FILTER (WHERE columna = 'evento_id') AS evento_id,
    max(cell) FILTER (WHERE columna = 'cliente_id') AS cliente_id,
    max(cell) FILTER (WHERE columna = 'session_id') AS session_id,
    max(cell) FILTER (WHERE columna = 'tipo_evento') AS tipo_evento,
    max(moment) FILTER (WHERE columna = 'timestamp_evento') AS timestamp_evento,
    max(cell) FILTER (WHERE columna = 'producto_id') AS producto_id,
    max(cell) FILTER (WHERE columna = 'dispositivo') AS dispositivo,
    max(cell) FILTER (WHERE columna = 'pais') AS pais,
    max(whole) FILTER (WHERE columna = 'duracion_seg') AS duracion_seg
FROM clean_cells
WHERE tabla = 'eventos'
GROUP BY fila
