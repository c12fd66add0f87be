-- Premium of policies with open incidents, per period and business line.
WITH r AS (
  SELECT DISTINCT row_id, esquema, linea_negocio, poliza_id, prima_centavos FROM landed_rows
), risk AS (
  SELECT DISTINCT poliza_id_nk AS p FROM incidents
  WHERE poliza_id_nk IS NOT NULL AND severidad IS NOT NULL AND descripcion_error IS NOT NULL AND valores IS NOT NULL
    AND coalesce(activo, true) AND coalesce(status, 'DETECTADA') IN ('DETECTADA', 'EN_PEDIMENTO')
)
SELECT esquema, linea_negocio, count(DISTINCT poliza_id) AS polizas, count(DISTINCT p) AS polizas_riesgo,
       CAST(coalesce(sum(prima_centavos), 0) AS DECIMAL(38,0)) AS prima_total,
       CAST(coalesce(sum(prima_centavos) FILTER (WHERE p IS NOT NULL), 0) AS DECIMAL(38,0)) AS prima_riesgo
FROM r LEFT JOIN risk ON poliza_id = p GROUP BY esquema, linea_negocio
