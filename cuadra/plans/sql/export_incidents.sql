-- Full incident export as text columns.
WITH inc AS (
  SELECT doc_id AS id_bitacora, poliza_id_nk, id_pedimento_ref, CASE WHEN regexp_matches(fec_deteccion, '^\d{4}-\d{2}-\d{2}(T\d{2}:\d{2}:\d{2}(\.\d+)?Z?)?$') THEN try_cast(regexp_replace(fec_deteccion, 'Z$', '') AS TIMESTAMP) END AS fec_deteccion,
         CASE WHEN regexp_matches(fec_actualizacion, '^\d{4}-\d{2}-\d{2}(T\d{2}:\d{2}:\d{2}(\.\d+)?Z?)?$') THEN try_cast(regexp_replace(fec_actualizacion, 'Z$', '') AS TIMESTAMP) END AS fec_actualizacion, coalesce(status, 'DETECTADA') AS status,
         usuario_atencion, severidad, linea_negocio, ramo, sub_ramo, cve_producto,
         coalesce(fase_proceso, 'MIT_VALIDACION') AS fase_proceso, descripcion_error, valores,
         coalesce(tags_config, []::VARCHAR[]) AS tags_config, coalesce(activo, true) AS activo
  FROM incidents
  WHERE poliza_id_nk IS NOT NULL AND severidad IS NOT NULL AND descripcion_error IS NOT NULL AND valores IS NOT NULL
)
SELECT coalesce(id_bitacora, '') AS ID_Bitacora, coalesce(poliza_id_nk, '') AS Poliza_NK, coalesce(severidad, '') AS Severidad,
       coalesce(status, '') AS Status, coalesce(strftime(fec_actualizacion, '%Y-%m-%d %H:%M'), '') AS Fec_Status,
       CAST(CAST(coalesce(trunc((epoch_us(TIMESTAMP '2025-01-01 08:00:00') - epoch_us(fec_deteccion)) / 86400000000), 0) AS INTEGER) AS VARCHAR) AS Antiguedad,
       coalesce(linea_negocio, '') AS Linea, coalesce(ramo, '') AS Ramo, coalesce(sub_ramo, '') AS Subramo,
       coalesce(cve_producto, '') AS Producto, coalesce(fase_proceso, '') AS Fase,
       coalesce(valores.valor_incorrecto, '') AS Valor_Incorrecto, coalesce(valores.valor_sugerido, '') AS Valor_Sugerido,
       coalesce(descripcion_error, '') AS Descripcion, coalesce(array_to_string(tags_config, '|'), '') AS Tags
FROM inc
