-- uses: clean_cells, hash_pii, mask_phone
SELECT
    max(cell) FILTER (WHERE columna = 'cliente_id') AS cliente_id,
    max(hash_pii.nombre) AS nombre,
    max(hash_pii.apellido) AS apellido,
    max(hash_pii.email) AS email,
    max(masked) AS telefono,
    max(cell) FILTER (WHERE columna = 'ciudad') AS ciudad,
    max(cell) FILTER (WHERE columna = 'pais') AS pais,
    max(cell) FILTER (WHERE columna = 'segmento') AS segmento,
    max(moment::DATE) FILTER (WHERE columna = 'fecha_registro') AS fecha_registro,
    max(moment::DATE) FILTER (WHERE columna = 'fecha_consentimiento') AS fecha_consentimiento,
    max(flag) FILTER (WHERE columna = 'activo') AS activo,
    max(cell) FILTER (WHERE columna = 'data_owner') AS data_owner,
    max(cell) FILTER (WHERE columna = 'clasificacion_dato') AS clasificacion_dato
FROM clean_cells JOIN hash_pii USING (fila) JOIN mask_phone USING (fila)
WHERE tabla = 'clientes'
GROUP BY fila
