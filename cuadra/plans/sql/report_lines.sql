-- Fixed-width text line per discrepancy.
WITH ranked AS (
  SELECT esquema, database, tabla, unloaded, copied, unloaded - copied AS diferencia,
         CAST(row_number() OVER (PARTITION BY esquema ORDER BY abs(unloaded - copied) DESC, tabla, database) AS INTEGER) AS posicion
  FROM control_totals WHERE unloaded <> copied
)
SELECT esquema, database, tabla, printf('%-15s %-35s %12s %12s %12s', database, tabla, format('{:,}', unloaded), format('{:,}', copied), format('{:,}', diferencia)) AS linea,
       CASE WHEN diferencia > 0 THEN 'FALTANTE' ELSE 'EXCEDENTE' END AS clase
FROM ranked
