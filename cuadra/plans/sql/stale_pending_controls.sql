-- Control rows still PENDIENTE after their period's cut-off, as of 2025-01-01 08:00.
WITH c AS (
  SELECT *, try_strptime(regexp_extract(esquema, '^insumos_([0-9]{6})$', 1) || '01', '%Y%m%d')
            + INTERVAL 1 MONTH + INTERVAL 8 HOUR AS corte
  FROM control_totals
)
SELECT esquema, database, tabla, fecha_ejecucion, corte,
       CAST(trunc((epoch_us(TIMESTAMP '2025-01-01 08:00:00') - epoch_us(corte)) / 86400000000) AS INTEGER) AS dias_vencido
FROM c WHERE estatus = 'PENDIENTE' AND corte < TIMESTAMP '2025-01-01 08:00:00'
