-- Clean orders with their listed values folded. None of those values has inner white space.
-- uses: clean_orders
SELECT * REPLACE (
    lower(regexp_extract(estado, '[\pL_]+')) AS estado,
    lower(regexp_extract(canal, '[\pL_]+')) AS canal,
    lower(regexp_extract(pais_envio, '[\pL_]+')) AS pais_envio)
FROM clean_orders
