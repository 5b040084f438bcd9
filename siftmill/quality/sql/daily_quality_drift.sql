-- uses: raw_rows, apply_rule_chain
WITH days AS (
    SELECT tabla, lote, count(*) AS row_count,
        count(*) FILTER (WHERE regla <> 'RETENCION') AS rejected_rows
    FROM raw_rows JOIN apply_rule_chain USING (tabla, fila)
    GROUP BY tabla, lote
)
SELECT today.*, today.rejected_rows / today.row_count AS reject_rate,
    sum(earlier.rejected_rows) / sum(earlier.row_count) AS baseline_rate,
    coalesce(today.row_count >= 20 AND today.rejected_rows * sum(earlier.row_count)
        > 2 * sum(earlier.rejected_rows) * today.row_count, false) AS alert
FROM days AS today LEFT JOIN days AS earlier
    ON earlier.tabla = today.tabla AND earlier.lote BETWEEN today.lote - 28 AND today.lote - 1
GROUP BY today.tabla, today.lote, today.row_count, today.rejected_rows
