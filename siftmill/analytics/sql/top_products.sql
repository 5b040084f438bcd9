-- uses: clean_products, clean_order_lines
SELECT nombre_producto, sum(cantidad)::BIGINT AS unidades_vendidas
FROM clean_order_lines JOIN clean_products USING (producto_id)
GROUP BY ALL
ORDER BY unidades_vendidas DESC NULLS LAST, nombre_producto
LIMIT 10
