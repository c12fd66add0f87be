-- Stored control rows whose copied count no longer matches the landed rows.
WITH listed AS (SELECT DISTINCT esquema, tabla FROM landed_tables),
landed AS (SELECT esquema, tabla, count(*) AS n FROM landed_rows GROUP BY esquema, tabla),
counts AS (
  SELECT coalesce(l.esquema, r.esquema) AS esquema, coalesce(l.tabla, r.tabla) AS tabla,
         CAST(coalesce(r.n, 0) AS BIGINT) AS row_count
  FROM listed l FULL JOIN landed r ON l.esquema = r.esquema AND l.tabla = r.tabla
)
SELECT s.esquema, s.database, s.tabla, s.copied AS stored_copied, coalesce(c.row_count, 0) AS current_copied,
       coalesce(c.row_count, 0) - s.copied AS delta,
       CASE WHEN s.unloaded = coalesce(c.row_count, 0) THEN 'OK' ELSE 'DISCREPANCIA' END AS estatus_now
FROM control_totals s LEFT JOIN counts c ON c.esquema = s.esquema AND c.tabla = s.tabla
WHERE s.copied <> coalesce(c.row_count, 0)
