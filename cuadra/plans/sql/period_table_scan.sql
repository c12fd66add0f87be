-- Existing tables per period schema.
WITH listed AS (SELECT DISTINCT esquema, tabla FROM landed_tables),
landed AS (SELECT DISTINCT esquema, tabla FROM landed_rows)
SELECT coalesce(l.esquema, r.esquema) AS esquema, coalesce(l.tabla, r.tabla) AS tabla,
       l.esquema IS NOT NULL AS in_catalog, r.esquema IS NOT NULL AS has_rows
FROM listed l FULL JOIN landed r ON l.esquema = r.esquema AND l.tabla = r.tabla
