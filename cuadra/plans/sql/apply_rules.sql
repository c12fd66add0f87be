-- Active rules evaluated on the landed rows in their scope.
WITH r AS (
  SELECT * FROM quality_rules
  WHERE coalesce(activo, coalesce(upper(regexp_replace(status, '^\s+|\s+$', '', 'g')) = 'ACTIVO', false))
    AND nombre_funcion IN ('fn_rfc_longitud', 'fn_poliza_formato', 'fn_prima_positiva', 'fn_emision_en_periodo',
                           'fn_producto_informado', 'fn_ramo_catalogo')
), f AS (
  SELECT row_id, esquema, tabla, poliza_id, linea_negocio, ramo, subramo, cve_producto, 'fn_rfc_longitud' AS fn, rfc AS valor
  FROM landed_rows WHERE rfc IS NULL OR length(rfc) NOT IN (12, 13)
  UNION ALL SELECT row_id, esquema, tabla, poliza_id, linea_negocio, ramo, subramo, cve_producto, 'fn_poliza_formato', poliza_id
  FROM landed_rows WHERE NOT coalesce(regexp_matches(poliza_id, '^POL-[0-9]{8}$'), false)
  UNION ALL SELECT row_id, esquema, tabla, poliza_id, linea_negocio, ramo, subramo, cve_producto, 'fn_prima_positiva',
         CAST(prima_centavos AS VARCHAR)
  FROM landed_rows WHERE prima_centavos IS NULL OR prima_centavos <= 0
  UNION ALL SELECT row_id, esquema, tabla, poliza_id, linea_negocio, ramo, subramo, cve_producto, 'fn_emision_en_periodo',
         strftime(fec_emision, '%Y-%m-%d')
  FROM landed_rows WHERE fec_emision IS NULL OR coalesce(fec_emision > last_day(try_strptime(
         regexp_extract(esquema, '^insumos_([0-9]{6})$', 1) || '01', '%Y%m%d')::DATE), false)
  UNION ALL SELECT row_id, esquema, tabla, poliza_id, linea_negocio, ramo, subramo, cve_producto, 'fn_producto_informado', cve_producto
  FROM landed_rows WHERE (cve_producto IS NULL OR regexp_replace(cve_producto, '^\s+|\s+$', '', 'g') = '')
  UNION ALL SELECT row_id, esquema, tabla, poliza_id, linea_negocio, ramo, subramo, cve_producto, 'fn_ramo_catalogo', ramo
  FROM landed_rows WHERE NOT coalesce(ramo IN ('VIDA', 'GMM', 'AUTOS', 'DAÑOS'), false)
), failures AS (
  SELECT DISTINCT f.row_id, f.esquema, f.tabla, r.doc_id AS id_regla, r.nombre_funcion, r.severidad, f.poliza_id,
         f.valor AS valor_incorrecto, r.descripcion
  FROM f JOIN r ON r.nombre_funcion = f.fn
  WHERE ((r.linea_producto IS NULL OR regexp_replace(r.linea_producto, '^\s+|\s+$', '', 'g') = '') OR r.linea_producto = f.linea_negocio)
    AND ((r.ramo IS NULL OR regexp_replace(r.ramo, '^\s+|\s+$', '', 'g') = '') OR r.ramo = f.ramo)
    AND ((r.subramo IS NULL OR regexp_replace(r.subramo, '^\s+|\s+$', '', 'g') = '') OR r.subramo = f.subramo)
    AND ((r.cve_producto IS NULL OR regexp_replace(r.cve_producto, '^\s+|\s+$', '', 'g') = '') OR r.cve_producto = f.cve_producto)
)
SELECT row_id, esquema, tabla, id_regla, nombre_funcion, severidad, poliza_id, valor_incorrecto FROM failures
