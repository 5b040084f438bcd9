-- uses: clean_products, clean_orders, clean_order_lines
SELECT categoria, avg(clean_orders.descuento_pct) AS porcentaje_descuento_medio
FROM clean_order_lines JOIN clean_orders USING (pedido_id) JOIN clean_products USING (producto_id)
GROUP BY ALL
