-- uses: clean_orders
SELECT pais_envio, count(*) AS total_pedidos, sum(total_neto)::DECIMAL(24, 2) AS ingresos_totales
FROM clean_orders
GROUP BY ALL
