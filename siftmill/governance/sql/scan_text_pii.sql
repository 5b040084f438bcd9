SELECT DISTINCT respuesta_id,
    regexp_matches(lower(consulta_sql), 'nombre|apellido|email|telefono') IS TRUE AS sql_flagged,
    regexp_matches(respuesta, '[a-zA-Z0-9._%+-]+@[a-zA-Z0-9.-]+\.[a-zA-Z]{2,}') IS TRUE AS has_email,
    regexp_matches(respuesta, '(^|[^\pL\pN_])\p{Nd}{7,15}($|[^\pL\pN_])') IS TRUE AS has_number,
    CASE WHEN has_email OR has_number
        THEN 'BLOQUEO DE SEGURIDAD: La respuesta contenía datos personales (PII) y ha sido interceptada.'
        ELSE respuesta
    END AS released_text
FROM respuestas
