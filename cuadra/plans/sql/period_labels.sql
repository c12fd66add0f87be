-- Period code, bounds and rebuilt name of every schema seen.
WITH s AS (SELECT esquema FROM landed_tables UNION SELECT esquema FROM control_totals),
p AS (SELECT esquema, regexp_extract(esquema, 'insumos_([0-9]{6})', 1) AS periodo FROM s)
SELECT esquema, NULLIF(periodo, '') AS periodo, try_cast(substr(periodo, 1, 4) AS INTEGER) AS anio,
       try_cast(substr(periodo, 5, 2) AS INTEGER) AS mes,
       try_strptime(periodo || '01', '%Y%m%d')::DATE AS inicio,
       last_day(try_strptime(periodo || '01', '%Y%m%d')::DATE) AS fin,
       printf('insumos_%04d%02d', try_cast(substr(periodo, 1, 4) AS INTEGER), try_cast(substr(periodo, 5, 2) AS INTEGER)) AS esquema_rebuilt
FROM p
