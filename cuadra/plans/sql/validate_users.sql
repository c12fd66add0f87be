-- User form checks.
WITH c AS (
  SELECT doc_id AS id_usuario, list_filter([
    CASE WHEN NOT coalesce(regexp_matches(doc_id, '^[A-Za-z0-9._@-]+$'), false) THEN 'bad_id' END,
    CASE WHEN (nombre_completo IS NULL OR regexp_replace(nombre_completo, '^\s+|\s+$', '', 'g') = '') THEN 'no_name' END,
    CASE WHEN correo_electronico IS NOT NULL AND correo_electronico <> ''
          AND NOT regexp_matches(correo_electronico, '^[^\s@]+@[^\s@]+\.[^\s@]+$') THEN 'bad_email' END,
    CASE WHEN responsabilidades IS NULL OR len(responsabilidades) = 0 THEN 'no_responsibility' END,
    CASE WHEN coalesce(len(list_filter(responsabilidades, lambda r: (r.linea_negocio IS NULL OR regexp_replace(r.linea_negocio, '^\s+|\s+$', '', 'g') = '') OR (r.ramo IS NULL OR regexp_replace(r.ramo, '^\s+|\s+$', '', 'g') = ''))) > 0, false)
         THEN 'incomplete_responsibility' END], lambda x: x IS NOT NULL) AS errors
  FROM gov_users
)
SELECT * FROM c WHERE len(errors) > 0
