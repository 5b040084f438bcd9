-- uses: clean_orders, clean_order_lines
SELECT pedido_id,
    CASE
        WHEN count(item_id) = 0 THEN 'no_lines'
        WHEN count(cliente_id) = 0 THEN 'no_order'
        ELSE 'mismatch'
    END AS finding,
    count(item_id) AS line_count, total_bruto, sum(subtotal)::DECIMAL(24, 2) AS lines_total,
    (total_bruto - lines_total)::DECIMAL(24, 2) AS difference
FROM clean_orders FULL JOIN clean_order_lines USING (pedido_id)
GROUP BY pedido_id, total_bruto
HAVING (abs(difference) <= 0.01) IS NOT TRUE
