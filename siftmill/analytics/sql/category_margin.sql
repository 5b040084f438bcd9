-- uses: clean_products, clean_orders, clean_order_lines
WITH sold AS (
    SELECT date_trunc('month', fecha_pedido)::DATE AS order_month,
        lower(regexp_extract(categoria, '\pL+')) AS categoria, cantidad,
        subtotal::DECIMAL(20, 2)
            * CASE WHEN o.descuento_pct BETWEEN 0 AND 1 THEN 1 - o.descuento_pct ELSE 1 END AS earned,
        cantidad * costo::DECIMAL(20, 2) AS spent
    FROM clean_order_lines
        JOIN clean_orders AS o USING (pedido_id)
        JOIN clean_products USING (producto_id)
)
SELECT order_month, categoria, sum(cantidad)::BIGINT AS units, sum(earned)::DOUBLE AS revenue,
    sum(spent)::DOUBLE AS total_cost, sum(earned - spent)::DOUBLE AS margin,
    count(*) FILTER (WHERE earned < spent) AS loss_lines
FROM sold
WHERE order_month IS NOT NULL AND earned - spent IS NOT NULL AND cantidad > 0
GROUP BY ALL
