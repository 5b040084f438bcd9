-- uses: raw_cells
SELECT tabla, fila, columna,
    CASE
        WHEN number < 0 THEN 'negative'
        WHEN number > 1 AND columna = 'descuento_pct' THEN 'discount_over_1'
        WHEN number = 0 AND columna = 'stock_disponible' THEN 'zero_stock'
    END AS check_name,
    number AS found_value
FROM raw_cells
WHERE is_number_column AND check_name IS NOT NULL
