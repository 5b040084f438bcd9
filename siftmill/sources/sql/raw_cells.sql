-- Every source cell of the five raw tables, with each way in which it can be read.
-- uses: source_columns, missing_tokens
WITH written AS (
    SELECT 'clientes' AS tabla, * FROM clientes
        UNPIVOT INCLUDE NULLS (written FOR columna IN (COLUMNS(* EXCLUDE (fila, lote))))
    UNION ALL SELECT 'productos', * FROM productos
        UNPIVOT INCLUDE NULLS (written FOR columna IN (COLUMNS(* EXCLUDE (fila, lote))))
    UNION ALL SELECT 'pedidos', * FROM pedidos
        UNPIVOT INCLUDE NULLS (written FOR columna IN (COLUMNS(* EXCLUDE (fila, lote))))
    UNION ALL SELECT 'detalle_pedidos', * FROM detalle_pedidos
        UNPIVOT INCLUDE NULLS (written FOR columna IN (COLUMNS(* EXCLUDE (fila, lote))))
    UNION ALL SELECT 'eventos', * FROM eventos
        UNPIVOT INCLUDE NULLS (written FOR columna IN (COLUMNS(* EXCLUDE (fila, lote))))
), present AS (
    SELECT * EXCLUDE (written),
        CASE WHEN written NOT IN (FROM missing_tokens) THEN written END AS cell
    FROM written JOIN source_columns USING (tabla, columna)
), readings AS (
    SELECT *,
        lower(regexp_replace(cell, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g')) AS folded,
        CASE WHEN regexp_full_match(cell, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d\d?)? *')
            THEN trim(cell) END AS numeral,
        CASE WHEN cell >= '0001' AND regexp_full_match(
                cell, '\d{4}-\d\d-\d\d([ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d)?')
            THEN try_cast(cell AS TIMESTAMP) END AS moment,
        CASE lower(cell) WHEN 'true' THEN true WHEN 'false' THEN false END AS flag
    FROM present
)
SELECT *, numeral::DOUBLE AS number, try_cast(trunc(numeral::DOUBLE) AS INT) AS whole,
    CASE declared_type
        WHEN 'decimal(5,2)' THEN try_cast(numeral AS DECIMAL(5, 2))
        WHEN 'decimal(12,2)' THEN try_cast(numeral AS DECIMAL(12, 2))
        WHEN 'decimal(14,2)' THEN try_cast(numeral AS DECIMAL(14, 2))
    END AS amount
FROM readings
