-- Headline figures.
WITH req AS (
  SELECT doc_id AS id_pedimento, coalesce(id_pedimento_padre, '') AS id_pedimento_padre, titulo,
         coalesce(id_responsable, '') AS id_responsable,
         coalesce(usuarios_involucrados, []::VARCHAR[]) AS usuarios_involucrados,
         coalesce(status, 'SOLICITADO') AS status, CASE WHEN regexp_matches(fec_inicio, '^\d{4}-\d{2}-\d{2}$') THEN try_cast(fec_inicio AS DATE) END AS fec_inicio, CASE WHEN regexp_matches(fec_fin, '^\d{4}-\d{2}-\d{2}$') THEN try_cast(fec_fin AS DATE) END AS fec_fin,
         CASE WHEN regexp_matches(fec_escala, '^\d{4}-\d{2}-\d{2}$') THEN try_cast(fec_escala AS DATE) END AS fec_escala, coalesce(linea_negocio, '') AS linea_negocio, coalesce(ramo, '') AS ramo,
         coalesce(subramo, '') AS subramo, coalesce(cve_producto, '') AS cve_producto,
         coalesce(tags_pedimento, []::VARCHAR[]) AS tags_pedimento, coalesce(activo, true) AS activo, fec_status
  FROM work_requests WHERE titulo IS NOT NULL
), dl AS (
  SELECT id_pedimento, coalesce(fec_escala, fec_fin) AS escala,
         CASE WHEN coalesce(fec_escala, fec_fin) IS NOT NULL AND DATE '2025-01-01' > coalesce(fec_escala, fec_fin) THEN 'ESCALADO'
              WHEN fec_fin IS NOT NULL AND DATE '2025-01-01' > fec_fin THEN 'VENCIDO' ELSE 'EN_TIEMPO' END AS semaforo,
         id_responsable, linea_negocio, status, fec_status
  FROM req WHERE activo AND status NOT IN ('FINALIZADO', 'CANCELADO')
), inc AS (
  SELECT doc_id AS id_bitacora, poliza_id_nk, id_pedimento_ref, CASE WHEN regexp_matches(fec_deteccion, '^\d{4}-\d{2}-\d{2}(T\d{2}:\d{2}:\d{2}(\.\d+)?Z?)?$') THEN try_cast(regexp_replace(fec_deteccion, 'Z$', '') AS TIMESTAMP) END AS fec_deteccion,
         CASE WHEN regexp_matches(fec_actualizacion, '^\d{4}-\d{2}-\d{2}(T\d{2}:\d{2}:\d{2}(\.\d+)?Z?)?$') THEN try_cast(regexp_replace(fec_actualizacion, 'Z$', '') AS TIMESTAMP) END AS fec_actualizacion, coalesce(status, 'DETECTADA') AS status,
         usuario_atencion, severidad, linea_negocio, ramo, sub_ramo, cve_producto,
         coalesce(fase_proceso, 'MIT_VALIDACION') AS fase_proceso, descripcion_error, valores,
         coalesce(tags_config, []::VARCHAR[]) AS tags_config, coalesce(activo, true) AS activo
  FROM incidents
  WHERE poliza_id_nk IS NOT NULL AND severidad IS NOT NULL AND descripcion_error IS NOT NULL AND valores IS NOT NULL
)
SELECT (SELECT count(*) FROM dl) AS pedimentos_abiertos,
       (SELECT count(*) FROM dl WHERE semaforo = 'ESCALADO') AS pedimentos_escalados,
       (SELECT count(*) FROM inc WHERE (activo AND status IN ('DETECTADA', 'EN_PEDIMENTO')) AND severidad = 'ALTA') AS incidencias_criticas
