-- One alert per period with any differing row.
WITH tot AS (
  SELECT esquema, regexp_extract(esquema, '^insumos_([0-9]{6})$', 1) AS periodo,
         count(*) FILTER (WHERE unloaded <> copied) AS n_discrepancias, count(*) AS total_tablas,
         count(*) FILTER (WHERE unloaded = copied) AS tablas_ok, count(*) FILTER (WHERE unloaded <> copied) AS tablas_dif,
         CAST(sum(unloaded) AS BIGINT) AS total_unloaded, CAST(sum(copied) AS BIGINT) AS total_copied,
         CAST(sum(unloaded - copied) AS BIGINT) AS total_diferencia
  FROM control_totals GROUP BY esquema
)
SELECT esquema, periodo, n_discrepancias,
       printf('Cifras control %s: %d tablas con discrepancias', periodo, n_discrepancias) AS subject,
       total_unloaded, total_copied, total_diferencia
FROM tot WHERE n_discrepancias > 0
