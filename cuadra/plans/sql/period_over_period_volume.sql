-- Each table's count against the previous calendar month.
WITH listed AS (SELECT DISTINCT esquema, tabla FROM landed_tables),
landed AS (SELECT esquema, tabla, count(*) AS n FROM landed_rows GROUP BY esquema, tabla),
counts AS (
  SELECT regexp_extract(coalesce(l.esquema, r.esquema), '^insumos_([0-9]{6})$', 1) AS periodo,
         coalesce(l.tabla, r.tabla) AS tabla, CAST(coalesce(r.n, 0) AS BIGINT) AS row_count
  FROM listed l FULL JOIN landed r ON l.esquema = r.esquema AND l.tabla = r.tabla
)
SELECT c.periodo, c.tabla, c.row_count, p.row_count AS prev_count, c.row_count - p.row_count AS change,
       CASE WHEN p.row_count <> 0 THEN c.row_count / p.row_count END AS ratio
FROM counts c LEFT JOIN counts p
  ON p.tabla = c.tabla AND p.periodo = strftime(try_strptime(c.periodo || '01', '%Y%m%d') - INTERVAL 1 MONTH, '%Y%m')
