-- uses: raw_cells
WITH parts AS (
    SELECT tabla, fila,
        max(amount) FILTER (
            WHERE columna IN ('total_bruto', 'precio_unitario', 'precio_venta')) AS base,
        max(whole) FILTER (WHERE columna = 'cantidad') AS units,
        max(amount) FILTER (WHERE columna = 'descuento_pct') AS discount
    FROM raw_cells
    GROUP BY tabla, fila
), compared AS (
    SELECT tabla, fila, columna, amount AS stated_amount,
        CASE tabla
            WHEN 'pedidos' THEN base::DECIMAL(20, 2) * (1 - discount)
            WHEN 'detalle_pedidos' THEN base::DECIMAL(20, 2) * (1 - discount) * units
            ELSE base
        END AS other
    FROM raw_cells JOIN parts USING (tabla, fila)
    WHERE columna IN ('total_neto', 'subtotal', 'costo')
)
SELECT * EXCLUDE (other), other::DOUBLE AS compared_with
FROM compared
WHERE CASE tabla
    WHEN 'productos' THEN stated_amount >= other ELSE abs(stated_amount - other) > 0.01 END
