-- Users conformed to the model, responsibilities included.
WITH usr AS (
  SELECT doc_id AS id_usuario, nombre_completo, coalesce(correo_electronico, '') AS correo_electronico,
         coalesce(id_reporta_a, '') AS id_reporta_a, coalesce(rol_jerarquico, 'ANALISTA') AS rol_jerarquico,
         list_transform(coalesce(responsabilidades, []), lambda r: {'linea_negocio': coalesce(r.linea_negocio, 'General'),
       'ramo': coalesce(r.ramo, 'General'), 'subramo': coalesce(r.subramo, ''), 'cve_producto': coalesce(r.cve_producto, ''),
       'es_principal': coalesce(r.es_principal, false)}) AS responsabilidades, coalesce(tags, '') AS tags, coalesce(activo, true) AS activo,
         coalesce(status, 'ACTIVO') AS status, fec_status
  FROM gov_users WHERE nombre_completo IS NOT NULL
)
SELECT * FROM usr
