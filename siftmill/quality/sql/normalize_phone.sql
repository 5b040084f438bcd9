-- uses: missing_tokens
SELECT fila,
    CASE
        WHEN telefono IS NULL OR telefono IN (FROM missing_tokens) OR digits = '' THEN 'N/A'
        WHEN starts_with(digits, code) THEN '+' || digits
        ELSE '+' || code || digits
    END AS normalized
FROM (
    SELECT fila, telefono, regexp_replace(telefono, '\P{Nd}', '', 'g') AS digits,
        CASE pais WHEN 'Colombia' THEN '57' WHEN 'Chile' THEN '56' WHEN 'Argentina' THEN '54'
            WHEN 'México' THEN '52' ELSE '' END AS code
    FROM clientes
)
