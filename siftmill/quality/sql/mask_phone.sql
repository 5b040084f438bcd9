-- uses: normalize_phone
SELECT *,
    CASE WHEN length(normalized) <= 4 THEN normalized
        ELSE left(normalized, 3) || repeat('*', length(normalized) - 7) || right(normalized, 4)
    END AS masked
FROM normalize_phone
