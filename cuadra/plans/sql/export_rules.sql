-- Full rule export as text columns.
SELECT doc_id AS "ID", nombre_funcion AS "Función", coalesce(descripcion, '') AS "Descripción", severidad AS "Severidad",
       coalesce(linea_producto, '') AS "Línea", coalesce(ramo, '') AS "Ramo", coalesce(subramo, '') AS "Subramo",
       coalesce(cve_producto, '') AS "Producto", coalesce(tags_config, '') AS "Tags",
       CASE WHEN activo THEN 'ACTIVO' ELSE 'INACTIVO' END AS "Status",
       coalesce(strftime(fec_status, '%Y-%m-%dT%H:%M:%S.%f'), '') AS "Fecha Actualización"
FROM quality_rules WHERE nombre_funcion IS NOT NULL AND severidad IS NOT NULL
