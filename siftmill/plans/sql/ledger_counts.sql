-- The audit ledger, without the free labels of the fields checked.
-- uses: source_columns, apply_rule_chain
WITH steps AS (
    SELECT tabla, unnest(range(1, 12))::INT AS paso FROM source_columns WHERE column_no = 1
), verdicts AS (
    SELECT tabla, fila, replace(regla, 'RETENCION', 'R11')[2:]::INT AS left_at FROM apply_rule_chain
)
SELECT upper(tabla) AS tabla, paso,
    CASE paso WHEN 11 THEN 'RETENCION' ELSE 'R' || paso END AS regla,
    count(fila) AS total_recibidos,
    count(fila) FILTER (WHERE left_at IS NULL OR left_at > paso) AS pasan_a_calidad,
    count(fila) FILTER (WHERE left_at <= paso) AS enviados_a_cuarentena,
    count(fila) FILTER (WHERE left_at = paso) AS removed_in_step,
    round(10000 * enviados_a_cuarentena / greatest(total_recibidos, 1)) / 100 AS tasa_error_pct
FROM steps LEFT JOIN verdicts USING (tabla)
GROUP BY steps.tabla, paso
