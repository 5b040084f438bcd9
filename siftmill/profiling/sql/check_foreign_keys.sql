-- uses: raw_cells, raw_rows
WITH links(child_table, fk_column, parent_table) AS (VALUES
    ('pedidos', 'cliente_id', 'clientes'),
    ('detalle_pedidos', 'pedido_id', 'pedidos'),
    ('detalle_pedidos', 'producto_id', 'productos'),
    ('eventos', 'cliente_id', 'clientes')
), checked AS (
    SELECT links.*, fila, cell,
        NOT EXISTS (FROM raw_rows WHERE raw_rows.tabla = parent_table AND row_key = cell) AS orphan
    FROM links LEFT JOIN raw_cells
        ON tabla = child_table AND columna = fk_column AND (tabla <> 'eventos' OR cell IS NOT NULL)
)
SELECT child_table, fk_column, parent_table, count(fila) AS checked_rows,
    count(fila) FILTER (WHERE orphan) AS orphan_rows,
    count(DISTINCT cell) FILTER (WHERE orphan) AS orphan_keys,
    (SELECT count(fila) FROM checked WHERE orphan) AS total_orphans
FROM checked
GROUP BY child_table, fk_column, parent_table
