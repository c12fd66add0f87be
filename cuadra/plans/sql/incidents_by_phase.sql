-- Incident count per process phase.
WITH inc AS (
  SELECT doc_id AS id_bitacora, poliza_id_nk, id_pedimento_ref, CASE WHEN regexp_matches(fec_deteccion, '^\d{4}-\d{2}-\d{2}(T\d{2}:\d{2}:\d{2}(\.\d+)?Z?)?$') THEN try_cast(regexp_replace(fec_deteccion, 'Z$', '') AS TIMESTAMP) END AS fec_deteccion,
         CASE WHEN regexp_matches(fec_actualizacion, '^\d{4}-\d{2}-\d{2}(T\d{2}:\d{2}:\d{2}(\.\d+)?Z?)?$') THEN try_cast(regexp_replace(fec_actualizacion, 'Z$', '') AS TIMESTAMP) END AS fec_actualizacion, coalesce(status, 'DETECTADA') AS status,
         usuario_atencion, severidad, linea_negocio, ramo, sub_ramo, cve_producto,
         coalesce(fase_proceso, 'MIT_VALIDACION') AS fase_proceso, descripcion_error, valores,
         coalesce(tags_config, []::VARCHAR[]) AS tags_config, coalesce(activo, true) AS activo
  FROM incidents
  WHERE poliza_id_nk IS NOT NULL AND severidad IS NOT NULL AND descripcion_error IS NOT NULL AND valores IS NOT NULL
)
SELECT fase_proceso, count(*) AS n FROM inc GROUP BY fase_proceso
