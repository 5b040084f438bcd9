-- uses: raw_cells, raw_rows
WITH RECURSIVE accounts AS (
    SELECT tabla, fila, row_key AS cliente_id
    FROM raw_rows
    WHERE tabla = 'clientes' AND copy_no = 1 AND row_key IS NOT NULL
), contacts AS (
    SELECT cliente_id,
        CASE columna WHEN 'email' THEN folded ELSE regexp_replace(cell, '\D', '', 'g') END AS contact
    FROM accounts JOIN raw_cells USING (tabla, fila)
    WHERE columna = 'email' AND contains(cell, '@')
        OR columna = 'telefono' AND length(contact) >= 7
            AND contact <> repeat(contact[1], length(contact))
), reached(cliente_id, other) AS (
    SELECT cliente_id, cliente_id FROM accounts
    UNION
    SELECT reached.cliente_id, there.cliente_id
    FROM reached
        JOIN contacts AS here ON here.cliente_id = reached.other
        JOIN contacts AS there USING (contact)
)
SELECT cliente_id, min(other) AS group_id, count(*) AS group_size FROM reached GROUP BY cliente_id
