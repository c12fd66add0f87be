-- Validation rules conformed to the model.
SELECT doc_id AS id_incidencia, nombre_funcion, descripcion, severidad, linea_producto, ramo, subramo, cve_producto,
       tags_config, coalesce(status, 'ACTIVO') AS status, coalesce(activo, true) AS activo, fec_status
FROM quality_rules WHERE nombre_funcion IS NOT NULL AND severidad IS NOT NULL
