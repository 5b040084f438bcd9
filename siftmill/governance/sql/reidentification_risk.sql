-- uses: clean_cells
WITH people AS (
    SELECT max(cell) FILTER (WHERE columna = 'cliente_id') AS cliente_id,
        max(folded) FILTER (WHERE columna = 'pais') AS pais,
        max(folded) FILTER (WHERE columna = 'ciudad') AS ciudad,
        max(folded) FILTER (WHERE columna = 'segmento') AS segmento
    FROM clean_cells
    WHERE tabla = 'clientes'
    GROUP BY fila
)
SELECT cliente_id, count(*) OVER (PARTITION BY pais, ciudad, segmento) AS group_size,
    count(*) OVER (PARTITION BY pais, segmento) AS size_without_city
FROM people
QUALIFY group_size < 5
