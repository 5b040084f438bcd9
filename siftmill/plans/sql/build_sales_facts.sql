-- uses: clean_customers, clean_products, clean_orders, clean_order_lines
WITH weighted AS (
    SELECT *, (total_neto * 100)::HUGEINT AS cents,
        if(sum(subtotal) OVER (PARTITION BY pedido_id) > 0, coalesce(subtotal, 0) * 100, 1)::HUGEINT
            AS weight
    FROM clean_orders LEFT JOIN clean_order_lines USING (pedido_id)
), running AS (
    SELECT *, row_number() OVER so_far AS line_no,
        (2 * cents * sum(weight) OVER so_far + sum(weight) OVER whole)
            // (2 * sum(weight) OVER whole) AS running_cents
    FROM weighted
    WINDOW whole AS (PARTITION BY pedido_id), so_far AS (PARTITION BY pedido_id ORDER BY item_id)
)
SELECT pedido_id, line_no::INT AS line_no, item_id, fecha_pedido, cliente_id, segmento, estado,
    canal, pais_envio, producto_id, categoria, cantidad,
    ((running_cents - lag(running_cents, 1, 0) OVER (PARTITION BY pedido_id ORDER BY line_no))
        ::DECIMAL(20, 0) * 0.01)::DECIMAL(14, 2) AS net_amount
FROM running
    LEFT JOIN clean_customers USING (cliente_id)
    LEFT JOIN clean_products USING (producto_id)
