-- uses: valid_order_versions, sink_clean
WITH observed AS (
    SELECT pedido_id, seen.status AS status, coalesce(seen.recibido, seen.lote) AS seen_at,
        row_number() OVER in_time AS place,
        seen.status IS DISTINCT FROM lag(seen.status) OVER in_time AS changes
    FROM valid_order_versions
    WHERE seen.origin = 'file' OR seen.origin = 'extract'
        AND seen.fila IN (SELECT fila FROM sink_clean WHERE tabla = 'pedidos')
    WINDOW in_time AS (
        PARTITION BY pedido_id
        ORDER BY coalesce(seen.recibido, seen.lote), seen.archivo_id NULLS FIRST, seen.record_no)
), numbered AS (
    SELECT *, (count_if(changes) OVER (PARTITION BY pedido_id ORDER BY place))::INT AS version_no
    FROM observed
)
SELECT pedido_id, version_no, status AS estado, min(seen_at) AS valid_from,
    lead(min(seen_at)) OVER (PARTITION BY pedido_id ORDER BY version_no) AS valid_to,
    count(*) AS observations
FROM numbered
GROUP BY pedido_id, version_no, status
