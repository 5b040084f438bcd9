-- uses: folded_orders
SELECT coalesce(period, 'ALL') AS order_month, coalesce(land, 'ALL') AS pais_envio,
    coalesce(channel, 'ALL') AS canal, count(*) AS order_count,
    count(DISTINCT cliente_id) AS buyers, sum(total_neto)::DECIMAL(24, 2) AS revenue,
    revenue::DOUBLE / count(total_neto) AS ticket_promedio
FROM (
    SELECT coalesce(strftime(fecha_pedido, '%Y-%m'), 'unknown') AS period, pais_envio AS land,
        canal AS channel, cliente_id, total_neto
    FROM folded_orders
)
GROUP BY CUBE (period, land, channel)
HAVING count(*) > 0
