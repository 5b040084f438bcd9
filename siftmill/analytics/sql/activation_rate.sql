-- uses: clean_customers, clean_orders
SELECT *, round(10000 * clientes_activos_con_compra / nullif(total_universo_clientes, 0)) / 100
    AS porcentaje_activacion
FROM (SELECT count(*) AS total_universo_clientes FROM clean_customers)
    POSITIONAL JOIN
    (SELECT count(DISTINCT cliente_id) AS clientes_activos_con_compra FROM clean_orders)
