-- uses: full_quality_run
SELECT tabla, clean_rows, removed_rows AS quarantined_rows, 11::BIGINT AS ledger_rows,
    CASE WHEN tabla IN ('CLIENTES', 'PEDIDOS') THEN 1 ELSE 2 END AS finished_in_attempt
FROM full_quality_run
