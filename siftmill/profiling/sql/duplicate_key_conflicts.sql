-- uses: raw_cells, raw_rows
WITH copied AS (
    SELECT tabla, row_key, fila, columna, column_no, cell
    FROM raw_cells JOIN raw_rows USING (tabla, fila)
        SEMI JOIN (FROM raw_rows WHERE copy_no = 2) USING (tabla, row_key)
), contents AS (
    SELECT tabla, row_key, fila, list(cell ORDER BY column_no) AS content FROM copied GROUP BY ALL
), differences AS (
    SELECT tabla, row_key, string_agg(columna, ',' ORDER BY column_no) AS names
    FROM (
        SELECT tabla, row_key, columna, column_no FROM copied
        GROUP BY ALL HAVING count(DISTINCT coalesce(cell, '')) > 1
    )
    GROUP BY ALL
)
SELECT tabla, row_key, count(*) AS copies, count(DISTINCT content) AS variants,
    min(fila) AS first_fila, coalesce(max(names), '') AS differing_columns
FROM contents LEFT JOIN differences USING (tabla, row_key)
GROUP BY tabla, row_key
