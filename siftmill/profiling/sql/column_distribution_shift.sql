-- uses: raw_cells, master_lists
WITH observed AS (
    SELECT tabla, columna, date_trunc('month', lote)::DATE AS month,
        if(is_number_column, 'number', 'category') AS kind,
        if(is_number_column, number + 0.0, NULL) AS x, if(is_number_column, NULL, folded) AS word
    FROM raw_cells
    WHERE is_number_column AND number IS NOT NULL
        OR cell IS NOT NULL AND (tabla, columna) IN (SELECT (tabla, columna) FROM master_lists)
), paired AS (
    SELECT tabla, columna, (month + to_months(shift))::DATE AS lote_month, kind, x, word,
        sum(1 - shift) AS here, sum(shift) AS earlier
    FROM observed, unnest([0, 1]) AS shifts(shift)
    GROUP BY ALL
), shares AS (
    SELECT *, sum(here) OVER whole AS value_count, sum(earlier) OVER whole AS previous_count,
        abs(here / value_count - earlier / previous_count) AS gap,
        abs(sum(here) OVER up_to / value_count - sum(earlier) OVER up_to / previous_count)
            AS cumulative_gap
    FROM paired
    WINDOW whole AS (PARTITION BY tabla, columna, lote_month),
        up_to AS (PARTITION BY tabla, columna, lote_month ORDER BY x)
)
SELECT tabla, columna, lote_month, kind, value_count::BIGINT AS value_count,
    previous_count::BIGINT AS previous_count,
    CASE WHEN previous_count = 0 THEN NULL WHEN kind = 'number' THEN max(cumulative_gap)
        ELSE sum(gap) / 2 END AS distance
FROM shares
WHERE value_count > 0
GROUP BY tabla, columna, lote_month, kind, value_count, previous_count
