-- The typed order table after a run (1), a replay (2) and a merge (3).
-- uses: clean_orders, replay_quarantine, upsert_order_updates
WITH recovered AS (SELECT * EXCLUDE (fila, repaired, later_copy) FROM replay_quarantine)
SELECT unnest([1, 2]) AS stage_no, * FROM clean_orders
UNION ALL SELECT 2, * FROM recovered
UNION ALL SELECT 3, * EXCLUDE (archivo_id, outcome) FROM upsert_order_updates
UNION ALL SELECT 3, * FROM recovered ANTI JOIN upsert_order_updates USING (pedido_id)
