-- The order rows that pass the rules when each is judged alone: those of the extract, the same
-- with their country repaired, and the records of delivered files.
-- uses: ingest_order_files, missing_tokens, master_lists
WITH written AS (
    SELECT 'extract' AS origin, * FROM pedidos
    UNION ALL BY NAME
    SELECT 'repair' AS origin, * REPLACE (
        CASE lower(regexp_replace(pais_envio, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g'))
            WHEN 'mexico' THEN 'México' WHEN 'peru' THEN 'Perú' ELSE pais_envio
        END AS pais_envio)
    FROM pedidos
    UNION ALL BY NAME
    SELECT 'file' AS origin, ingest_order_files.*, recibido
    FROM ingest_order_files JOIN archivos_pedidos USING (archivo_id)
), readings AS (
    SELECT *,
        [CASE WHEN cell >= '0001' AND regexp_full_match(
                cell, '\d{4}-\d\d-\d\d([ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d)?')
            THEN try_cast(cell AS TIMESTAMP) END
            FOR cell IN [fecha_pedido, fecha_entrega]] AS moments,
        [CASE WHEN regexp_full_match(cell, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d\d?)? *')
            THEN trim(cell) END
            FOR cell IN [total_bruto, descuento_pct, total_neto]] AS numerals,
        [lower(regexp_replace(cell, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g'))
            FOR cell IN [estado, canal, metodo_pago, pais_envio]] AS words
    FROM written
)
SELECT pedido_id, cliente_id, moments[1]::DATE AS fecha_pedido, moments[2]::DATE AS fecha_entrega,
    estado, canal, metodo_pago, pais_envio,
    try_cast(numerals[1] AS DECIMAL(14, 2)) AS total_bruto,
    try_cast(numerals[2] AS DECIMAL(5, 2)) AS descuento_pct,
    try_cast(numerals[3] AS DECIMAL(14, 2)) AS total_neto,
    struct_pack(origin, fila, lote, recibido, archivo_id, record_no, status := words[1]) AS seen
FROM readings
WHERE regexp_full_match(pedido_id, '[A-Z]{3,4}-\p{Nd}+')
    AND cliente_id NOT IN (FROM missing_tokens)
    AND readings.fecha_pedido NOT IN (FROM missing_tokens)
    AND regexp_full_match(data_owner, '[\pL\pN_.-]+@[\pL\pN_.-]+\.[\pL\pN_]{2,4}')
    AND numerals[1]::DOUBLE > 0 AND numerals[3]::DOUBLE > 0
    AND (list_max(moments) > TIMESTAMP '2025-01-15' OR moments[2] < moments[1]) IS NOT TRUE
    AND words[1] IN (SELECT folded FROM master_lists WHERE columna = 'estado')
    AND words[2] IN (SELECT folded FROM master_lists WHERE columna = 'canal')
    AND words[3] IN (SELECT folded FROM master_lists WHERE columna = 'metodo_pago')
    AND words[4] IN (SELECT folded FROM master_lists WHERE columna = 'pais_envio')
    AND (moments[1] < TIMESTAMP '2025-01-15' - to_days((
        SELECT retencion_dias FROM diccionario_datos WHERE tabla = 'pedidos' ORDER BY fila LIMIT 1
    ))) IS NOT TRUE
