-- Clean events with their listed values folded. None of those values has inner white space.
-- uses: clean_events
SELECT * REPLACE (
    lower(regexp_extract(tipo_evento, '[\pL_]+')) AS tipo_evento,
    lower(regexp_extract(dispositivo, '[\pL_]+')) AS dispositivo)
FROM clean_events
