-- uses: column_entries, raw_cells, dated_rows
SELECT tabla, entry.columna, retencion_dias,
    count(cell) FILTER (
        WHERE dated_rows.moment < TIMESTAMP '2025-01-15' - to_days(retencion_dias)) AS blanked_cells,
    count(cell) - blanked_cells AS kept_cells
FROM column_entries AS entry
    LEFT JOIN raw_cells USING (tabla, columna)
    LEFT JOIN dated_rows USING (tabla, fila)
WHERE retencion_dias IS NOT NULL AND tabla <> 'detalle_pedidos'
GROUP BY tabla, entry.columna, retencion_dias
