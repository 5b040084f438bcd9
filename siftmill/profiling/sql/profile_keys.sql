-- uses: source_columns, raw_rows
SELECT tabla, columna AS key_column, count(fila) AS row_count,
    count(DISTINCT row_key) AS distinct_keys, count(fila) - count(row_key) AS missing_key_rows,
    count(fila) FILTER (WHERE copy_no > 1) AS surplus_rows,
    coalesce(max(copy_no) FILTER (WHERE row_key IS NOT NULL), 0) AS max_copies
FROM source_columns LEFT JOIN raw_rows USING (tabla)
WHERE column_no = 1
GROUP BY tabla, columna
