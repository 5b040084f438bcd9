-- uses: clean_orders
WITH buyers AS (
    SELECT cliente_id, (DATE '2025-01-15' - max(fecha_pedido))::INT AS recency_days,
        count(*) AS order_count, sum(total_neto)::DECIMAL(24, 2) AS spend
    FROM clean_orders
    WHERE fecha_pedido IS NOT NULL AND total_neto IS NOT NULL
    GROUP BY cliente_id
)
SELECT *,
    (1 + 5 * (rank() OVER (ORDER BY -recency_days) - 1) // count(*) OVER ())::INT AS recency_score,
    (1 + 5 * (rank() OVER (ORDER BY order_count) - 1) // count(*) OVER ())::INT AS frequency_score,
    (1 + 5 * (rank() OVER (ORDER BY spend) - 1) // count(*) OVER ())::INT AS spend_score
FROM buyers
