-- uses: valid_order_versions, clean_orders
WITH winners AS (
    SELECT * EXCLUDE (seen), seen.archivo_id
    FROM valid_order_versions
    WHERE seen.origin = 'file'
    QUALIFY 1 = row_number() OVER (
        PARTITION BY pedido_id
        ORDER BY seen.recibido DESC, seen.archivo_id DESC, seen.record_no DESC)
)
SELECT *,
    CASE WHEN pedido_id IN (SELECT pedido_id FROM clean_orders) THEN 'updated' ELSE 'inserted'
    END AS outcome
FROM winners
UNION ALL
SELECT *, NULL, 'kept' FROM clean_orders ANTI JOIN winners USING (pedido_id)
