-- The raw rows of the tables that have dates, with their moment and whether it is past retention.
-- uses: raw_cells, table_policies
SELECT tabla, fila, columna, moment,
    coalesce(moment < TIMESTAMP '2025-01-15' - to_days(retencion_dias), false) AS expired
FROM raw_cells LEFT JOIN table_policies USING (tabla)
WHERE columna IN ('fecha_registro', 'fecha_creacion', 'fecha_pedido', 'timestamp_evento')
