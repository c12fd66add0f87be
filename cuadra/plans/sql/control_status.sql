-- Difference and computed status of stored control rows.
SELECT id, esquema, database, tabla, unloaded - copied AS diferencia,
       CASE WHEN unloaded - copied = 0 THEN 'OK' ELSE 'DISCREPANCIA' END AS estatus_calc,
       CASE WHEN unloaded - copied > 0 THEN 'FALTANTE' WHEN unloaded - copied < 0 THEN 'EXCEDENTE' END AS clase
FROM control_totals
