-- Rows loaded after their period's reconciliation cut-off.
WITH r AS (
  SELECT esquema, tabla, loaded_at,
         loaded_at > (try_strptime(regexp_extract(esquema, '^insumos_([0-9]{6})$', 1) || '01', '%Y%m%d')
                      + INTERVAL 1 MONTH + INTERVAL 8 HOUR) AS late
  FROM landed_rows
)
SELECT esquema, tabla, count(*) FILTER (WHERE late) AS late_rows, count(*) AS total_rows,
       min(loaded_at) FILTER (WHERE late) AS first_late, max(loaded_at) FILTER (WHERE late) AS last_late
FROM r GROUP BY esquema, tabla HAVING count(*) FILTER (WHERE late) > 0
