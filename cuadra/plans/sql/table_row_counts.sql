-- Exact landed rows per existing table.
WITH listed AS (SELECT DISTINCT esquema, tabla FROM landed_tables),
landed AS (SELECT esquema, tabla, count(*) AS n FROM landed_rows GROUP BY esquema, tabla),
counts AS (
  SELECT coalesce(l.esquema, r.esquema) AS esquema, coalesce(l.tabla, r.tabla) AS tabla,
         CAST(coalesce(r.n, 0) AS BIGINT) AS row_count
  FROM listed l FULL JOIN landed r ON l.esquema = r.esquema AND l.tabla = r.tabla
)
SELECT * FROM counts
