-- Documents missing required fields, with the missing names.
SELECT 'incidencias' AS registro, doc_id,
       list_filter([CASE WHEN descripcion_error IS NULL THEN 'descripcion_error' END,
                    CASE WHEN poliza_id_nk IS NULL THEN 'poliza_id_nk' END,
                    CASE WHEN severidad IS NULL THEN 'severidad' END,
                    CASE WHEN valores IS NULL THEN 'valores' END], lambda x: x IS NOT NULL) AS errors
FROM incidents WHERE poliza_id_nk IS NULL OR severidad IS NULL OR descripcion_error IS NULL OR valores IS NULL
UNION ALL SELECT 'pedimentos', doc_id, ['titulo'] FROM work_requests WHERE titulo IS NULL
UNION ALL SELECT 'reglas', doc_id,
       list_filter([CASE WHEN nombre_funcion IS NULL THEN 'nombre_funcion' END,
                    CASE WHEN severidad IS NULL THEN 'severidad' END], lambda x: x IS NOT NULL)
FROM quality_rules WHERE nombre_funcion IS NULL OR severidad IS NULL
UNION ALL SELECT 'usuarios', doc_id, ['nombre_completo'] FROM gov_users WHERE nombre_completo IS NULL
