-- uses: clean_orders
SELECT canal, sum(total_neto)::DOUBLE / count(total_neto) AS ticket_promedio
FROM clean_orders
GROUP BY ALL
