-- uses: clean_orders
SELECT metodo_pago, count(*) AS volumen_pedidos,
    sum(total_neto)::DECIMAL(24, 2) AS monto_total_acumulado
FROM clean_orders
GROUP BY ALL
