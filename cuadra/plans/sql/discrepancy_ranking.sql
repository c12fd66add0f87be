-- Differing control rows ranked per period.
WITH ranked AS (
  SELECT esquema, database, tabla, unloaded, copied, unloaded - copied AS diferencia,
         CAST(row_number() OVER (PARTITION BY esquema ORDER BY abs(unloaded - copied) DESC, tabla, database) AS INTEGER) AS posicion
  FROM control_totals WHERE unloaded <> copied
)
SELECT * FROM ranked
