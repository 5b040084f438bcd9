-- uses: raw_cells
SELECT tabla, fila, columna,
    CASE WHEN columna IN ('apellido', 'telefono') THEN 'mask' ELSE 'hash' END AS tier,
    CASE WHEN tier = 'mask' AND cell IS NOT NULL THEN 'REDACTED' ELSE sha256(folded)
    END AS protected_text
FROM raw_cells
WHERE columna IN ('nombre', 'apellido', 'email', 'telefono', 'proveedor_id', 'nombre_proveedor')
