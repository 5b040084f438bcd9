-- uses: clean_customers, clean_orders
WITH members AS (
    SELECT cliente_id, date_trunc('month', fecha_registro)::DATE AS cohort_month,
        count(*) OVER (PARTITION BY date_trunc('month', fecha_registro)) AS cohort_size
    FROM clean_customers
), bought AS (
    SELECT members.*, date_diff('month', cohort_month, fecha_pedido)::INT AS months_after,
        min(months_after) OVER (PARTITION BY cliente_id) AS first_month
    FROM members JOIN clean_orders USING (cliente_id)
    WHERE fecha_pedido >= cohort_month
)
SELECT cohort_month, months_after, cohort_size, count(DISTINCT cliente_id) AS buyers,
    count(DISTINCT cliente_id) FILTER (WHERE months_after = first_month) AS new_buyers,
    sum(new_buyers) OVER (PARTITION BY cohort_month ORDER BY months_after) / cohort_size
        AS activated_share
FROM bought
GROUP BY cohort_month, months_after, cohort_size
