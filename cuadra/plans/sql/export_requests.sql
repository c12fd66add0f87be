-- Full work request export as text columns.
WITH req AS (
  SELECT doc_id AS id_pedimento, coalesce(id_pedimento_padre, '') AS id_pedimento_padre, titulo,
         coalesce(id_responsable, '') AS id_responsable,
         coalesce(usuarios_involucrados, []::VARCHAR[]) AS usuarios_involucrados,
         coalesce(status, 'SOLICITADO') AS status, CASE WHEN regexp_matches(fec_inicio, '^\d{4}-\d{2}-\d{2}$') THEN try_cast(fec_inicio AS DATE) END AS fec_inicio, CASE WHEN regexp_matches(fec_fin, '^\d{4}-\d{2}-\d{2}$') THEN try_cast(fec_fin AS DATE) END AS fec_fin,
         CASE WHEN regexp_matches(fec_escala, '^\d{4}-\d{2}-\d{2}$') THEN try_cast(fec_escala AS DATE) END AS fec_escala, coalesce(linea_negocio, '') AS linea_negocio, coalesce(ramo, '') AS ramo,
         coalesce(subramo, '') AS subramo, coalesce(cve_producto, '') AS cve_producto,
         coalesce(tags_pedimento, []::VARCHAR[]) AS tags_pedimento, coalesce(activo, true) AS activo, fec_status
  FROM work_requests WHERE titulo IS NOT NULL
)
SELECT id_pedimento AS ID, coalesce(titulo, '') AS Titulo, id_pedimento_padre AS Padre, id_responsable AS Responsable,
       status AS Status, coalesce(strftime(fec_inicio, '%Y-%m-%d'), '') AS Fec_Inicio,
       coalesce(strftime(fec_fin, '%Y-%m-%d'), '') AS Fec_Fin, linea_negocio AS Linea, ramo AS Ramo, cve_producto AS Producto,
       coalesce(array_to_string(usuarios_involucrados, ';'), '') AS Involucrados,
       coalesce(array_to_string(tags_pedimento, '|'), '') AS Tags
FROM req
