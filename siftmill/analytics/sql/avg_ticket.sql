-- uses: clean_orders
SELECT count(total_neto) AS order_count, sum(total_neto)::DOUBLE / order_count AS ticket_promedio
FROM clean_orders
