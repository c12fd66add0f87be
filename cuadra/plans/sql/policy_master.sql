-- One record per policy, each field from the latest row that fills it.
WITH r AS (SELECT DISTINCT * FROM landed_rows WHERE poliza_id IS NOT NULL)
SELECT poliza_id,
       first(rfc ORDER BY esquema DESC, loaded_at DESC, row_id DESC) FILTER (WHERE trim(rfc, ' ' || chr(9)) <> '') AS rfc,
       first(linea_negocio ORDER BY esquema DESC, loaded_at DESC, row_id DESC) FILTER (WHERE trim(linea_negocio, ' ' || chr(9)) <> '') AS linea_negocio,
       first(ramo ORDER BY esquema DESC, loaded_at DESC, row_id DESC) FILTER (WHERE trim(ramo, ' ' || chr(9)) <> '') AS ramo,
       first(subramo ORDER BY esquema DESC, loaded_at DESC, row_id DESC) FILTER (WHERE trim(subramo, ' ' || chr(9)) <> '') AS subramo,
       first(cve_producto ORDER BY esquema DESC, loaded_at DESC, row_id DESC) FILTER (WHERE trim(cve_producto, ' ' || chr(9)) <> '') AS cve_producto,
       first(fec_emision ORDER BY esquema DESC, loaded_at DESC, row_id DESC) FILTER (WHERE fec_emision IS NOT NULL) AS fec_emision,
       count(*) AS filas, count(DISTINCT tabla) AS tablas, min(esquema) AS primer_esquema, max(esquema) AS ultimo_esquema,
       CAST((count(DISTINCT lower(trim(rfc, ' ' || chr(9)))) FILTER (WHERE trim(rfc, ' ' || chr(9)) <> '') > 1)::INT
            + (count(DISTINCT lower(trim(linea_negocio, ' ' || chr(9)))) FILTER (WHERE trim(linea_negocio, ' ' || chr(9)) <> '') > 1)::INT
            + (count(DISTINCT lower(trim(ramo, ' ' || chr(9)))) FILTER (WHERE trim(ramo, ' ' || chr(9)) <> '') > 1)::INT
            + (count(DISTINCT lower(trim(subramo, ' ' || chr(9)))) FILTER (WHERE trim(subramo, ' ' || chr(9)) <> '') > 1)::INT
            + (count(DISTINCT lower(trim(cve_producto, ' ' || chr(9)))) FILTER (WHERE trim(cve_producto, ' ' || chr(9)) <> '') > 1)::INT
            + (count(DISTINCT fec_emision) FILTER (WHERE fec_emision IS NOT NULL) > 1)::INT AS INT) AS contradicciones
FROM r GROUP BY poliza_id
