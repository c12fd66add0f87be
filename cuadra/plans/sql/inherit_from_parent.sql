-- Line and branch taken from the direct parent.
WITH req AS (
  SELECT doc_id AS id_pedimento, coalesce(id_pedimento_padre, '') AS id_pedimento_padre, titulo,
         coalesce(id_responsable, '') AS id_responsable,
         coalesce(usuarios_involucrados, []::VARCHAR[]) AS usuarios_involucrados,
         coalesce(status, 'SOLICITADO') AS status, CASE WHEN regexp_matches(fec_inicio, '^\d{4}-\d{2}-\d{2}$') THEN try_cast(fec_inicio AS DATE) END AS fec_inicio, CASE WHEN regexp_matches(fec_fin, '^\d{4}-\d{2}-\d{2}$') THEN try_cast(fec_fin AS DATE) END AS fec_fin,
         CASE WHEN regexp_matches(fec_escala, '^\d{4}-\d{2}-\d{2}$') THEN try_cast(fec_escala AS DATE) END AS fec_escala, coalesce(linea_negocio, '') AS linea_negocio, coalesce(ramo, '') AS ramo,
         coalesce(subramo, '') AS subramo, coalesce(cve_producto, '') AS cve_producto,
         coalesce(tags_pedimento, []::VARCHAR[]) AS tags_pedimento, coalesce(activo, true) AS activo, fec_status
  FROM work_requests
)
SELECT c.id_pedimento, CASE WHEN p.id_pedimento IS NOT NULL THEN p.linea_negocio ELSE c.linea_negocio END AS linea_negocio,
       CASE WHEN p.id_pedimento IS NOT NULL THEN p.ramo ELSE c.ramo END AS ramo, p.id_pedimento IS NOT NULL AS heredado
FROM req c LEFT JOIN req p ON c.id_pedimento_padre = p.id_pedimento
WHERE c.titulo IS NOT NULL
