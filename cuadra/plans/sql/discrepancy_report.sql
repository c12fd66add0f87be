-- Per period with discrepancies: totals and ranked detail lines.
WITH tot AS (
  SELECT esquema, regexp_extract(esquema, '^insumos_([0-9]{6})$', 1) AS periodo,
         count(*) FILTER (WHERE unloaded <> copied) AS n_discrepancias, count(*) AS total_tablas,
         count(*) FILTER (WHERE unloaded = copied) AS tablas_ok, count(*) FILTER (WHERE unloaded <> copied) AS tablas_dif,
         CAST(sum(unloaded) AS BIGINT) AS total_unloaded, CAST(sum(copied) AS BIGINT) AS total_copied,
         CAST(sum(unloaded - copied) AS BIGINT) AS total_diferencia
  FROM control_totals GROUP BY esquema
), ranked AS (
  SELECT esquema, database, tabla, unloaded, copied, unloaded - copied AS diferencia,
         CAST(row_number() OVER (PARTITION BY esquema ORDER BY abs(unloaded - copied) DESC, tabla, database) AS INTEGER) AS posicion
  FROM control_totals WHERE unloaded <> copied
),
detail AS (SELECT esquema, string_agg(printf('%-15s %-35s %12s %12s %12s', database, tabla, format('{:,}', unloaded), format('{:,}', copied), format('{:,}', diferencia)), chr(10) ORDER BY posicion) AS detalle FROM ranked GROUP BY esquema)
SELECT t.esquema, t.periodo, t.n_discrepancias, t.total_tablas, t.tablas_ok, t.tablas_dif, t.total_unloaded,
       t.total_copied, t.total_diferencia, d.detalle
FROM tot t JOIN detail d USING (esquema) WHERE t.n_discrepancias > 0
