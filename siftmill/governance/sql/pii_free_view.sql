-- uses: column_entries
-- uses: clean_customers, clean_products, clean_orders, clean_order_lines, clean_events
WITH filled AS (
    SELECT 'clientes' AS tabla, count(COLUMNS(*)) FROM clean_customers
    UNION ALL BY NAME SELECT 'productos' AS tabla, count(COLUMNS(*)) FROM clean_products
    UNION ALL BY NAME SELECT 'pedidos' AS tabla, count(COLUMNS(*)) FROM clean_orders
    UNION ALL BY NAME SELECT 'detalle_pedidos' AS tabla, count(COLUMNS(*)) FROM clean_order_lines
    UNION ALL BY NAME SELECT 'eventos' AS tabla, count(COLUMNS(*)) FROM clean_events
)
SELECT tabla, columna, tipo_dato, descripcion,
    coalesce(upper(constraint_tipo) = 'PK', false) AS is_key, filled_cells
FROM (FROM filled UNPIVOT (filled_cells FOR columna IN (COLUMNS(* EXCLUDE (tabla)))))
    JOIN column_entries USING (tabla, columna)
WHERE NOT is_personal
