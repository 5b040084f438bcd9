-- uses: clean_customers, clean_orders
SELECT cliente_id, nombre, apellido, sum(total_neto)::DECIMAL(24, 2) AS total_gastado
FROM clean_customers JOIN clean_orders USING (cliente_id)
GROUP BY ALL
ORDER BY total_gastado DESC NULLS LAST, cliente_id
LIMIT 10
