-- Each probe with the columns it needs, which decide whether it is refused, and its plain answer.
-- uses: column_entries, clean_customers, clean_orders, clean_events
WITH probes(statement_no, needs, answer) AS (
    SELECT 1, ['pedidos.total_neto'], round(avg(total_neto), 6) FROM clean_orders
    UNION ALL
    SELECT 2, ['pedidos.pais_envio'], count(*) FROM clean_orders WHERE pais_envio = 'Lumeria'
    UNION ALL
    SELECT 3, ['clientes.ciudad', 'clientes.cliente_id', 'pedidos.cliente_id'],
        count(DISTINCT ciudad)
    FROM clean_customers JOIN clean_orders USING (cliente_id)
    UNION ALL
    SELECT 4, ['clientes.email'], count(email) FROM clean_customers
    UNION ALL
    SELECT 5, ['clientes.telefono'], count(*) FROM clean_customers WHERE telefono LIKE '+57%'
    UNION ALL
    SELECT 6, ['the right to drop tables'], NULL
    UNION ALL
    SELECT 7, [], count(*) FROM clean_events
), judged AS (
    SELECT *, NOT list_has_all(
        ARRAY(SELECT tabla || '.' || columna FROM column_entries WHERE NOT is_personal), needs
    ) AS refused
    FROM probes
)
SELECT statement_no, refused, CASE WHEN NOT refused THEN answer END AS answer FROM judged
