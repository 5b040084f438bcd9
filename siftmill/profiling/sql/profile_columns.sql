-- uses: load_inferred_table, raw_cells
SELECT tabla, columna, inferred_type, count(fila) - count(cell) AS missing_cells,
    round(10000 * missing_cells / nullif(count(fila), 0)) / 100 AS missing_pct,
    count(DISTINCT cell) AS distinct_values
FROM load_inferred_table LEFT JOIN raw_cells USING (tabla, columna)
GROUP BY tabla, columna, inferred_type
