-- Mean attention days per update month and change from the previous month.
WITH inc AS (
  SELECT doc_id AS id_bitacora, poliza_id_nk, id_pedimento_ref, CASE WHEN regexp_matches(fec_deteccion, '^\d{4}-\d{2}-\d{2}(T\d{2}:\d{2}:\d{2}(\.\d+)?Z?)?$') THEN try_cast(regexp_replace(fec_deteccion, 'Z$', '') AS TIMESTAMP) END AS fec_deteccion,
         CASE WHEN regexp_matches(fec_actualizacion, '^\d{4}-\d{2}-\d{2}(T\d{2}:\d{2}:\d{2}(\.\d+)?Z?)?$') THEN try_cast(regexp_replace(fec_actualizacion, 'Z$', '') AS TIMESTAMP) END AS fec_actualizacion, coalesce(status, 'DETECTADA') AS status,
         usuario_atencion, severidad, linea_negocio, ramo, sub_ramo, cve_producto,
         coalesce(fase_proceso, 'MIT_VALIDACION') AS fase_proceso, descripcion_error, valores,
         coalesce(tags_config, []::VARCHAR[]) AS tags_config, coalesce(activo, true) AS activo
  FROM incidents
  WHERE poliza_id_nk IS NOT NULL AND severidad IS NOT NULL AND descripcion_error IS NOT NULL AND valores IS NOT NULL
),
m AS (
  SELECT strftime(fec_actualizacion, '%Y-%m') AS mes, count(*) AS n,
         avg((epoch_us(fec_actualizacion) - epoch_us(fec_deteccion)) / 86400000000.0) AS dias_promedio
  FROM inc WHERE NOT (activo AND status IN ('DETECTADA', 'EN_PEDIMENTO')) AND fec_deteccion IS NOT NULL AND fec_actualizacion IS NOT NULL GROUP BY 1
)
SELECT m.mes, m.n, m.dias_promedio, p.dias_promedio AS previo, m.dias_promedio - p.dias_promedio AS cambio
FROM m LEFT JOIN m p ON p.mes = strftime(strptime(m.mes || '-01', '%Y-%m-%d') - INTERVAL 1 MONTH, '%Y-%m')
