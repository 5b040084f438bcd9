-- uses: source_columns, raw_cells
SELECT tabla, columna, count(number) AS value_count, avg(number) AS mean_value,
    stddev_samp(number) AS std_value, min(number) AS min_value,
    quantile_cont(number, 0.25) AS p25, quantile_cont(number, 0.5) AS p50,
    quantile_cont(number, 0.75) AS p75, max(number) AS max_value
FROM source_columns LEFT JOIN raw_cells USING (tabla, columna)
WHERE source_columns.is_number_column
GROUP BY tabla, columna
