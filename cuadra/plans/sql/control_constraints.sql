-- Candidate control rows the control table would refuse.
WITH scan AS (
  SELECT line_id, NULLIF(regexp_extract(file_name, 'cifras_([0-9]{6})', 1), '') AS periodo, line,
         regexp_replace(line, '^[ \t]+|[ \t]+$', '', 'g') AS t
  FROM manifest_lines WHERE line_no <> 1
), split AS (
  SELECT *,
    regexp_extract(t, '^("(?:[^"]|"")*"(?:[^",][^,]*)?|[^",][^,]*|)(?:,|$)', 1) AS f1,
    regexp_matches(t, '^(?:(?:"(?:[^"]|"")*"(?:[^",][^,]*)?|[^",][^,]*|),){2}') AS has3,
    regexp_extract(t, '^("(?:[^"]|"")*"(?:[^",][^,]*)?|[^",][^,]*|),("(?:[^"]|"")*"(?:[^",][^,]*)?|[^",][^,]*|),(.*)$', 1) AS r1,
    regexp_extract(t, '^("(?:[^"]|"")*"(?:[^",][^,]*)?|[^",][^,]*|),("(?:[^"]|"")*"(?:[^",][^,]*)?|[^",][^,]*|),(.*)$', 2) AS r2,
    regexp_extract(t, '^("(?:[^"]|"")*"(?:[^",][^,]*)?|[^",][^,]*|),("(?:[^"]|"")*"(?:[^",][^,]*)?|[^",][^,]*|),(.*)$', 3) AS rest
  FROM scan
), dec AS (
  SELECT *,
    regexp_replace(CASE WHEN starts_with(f1, '"') THEN replace(regexp_extract(f1, '^"((?:[^"]|"")*)"', 1), '""', '"') || regexp_extract(f1, '^"(?:[^"]|"")*"(.*)$', 1) ELSE f1 END, '^[ \t]+|[ \t]+$', '', 'g') AS first_field,
    regexp_replace(CASE WHEN starts_with(r1, '"') THEN replace(regexp_extract(r1, '^"((?:[^"]|"")*)"', 1), '""', '"') || regexp_extract(r1, '^"(?:[^"]|"")*"(.*)$', 1) ELSE r1 END, '^[ \t]+|[ \t]+$', '', 'g') AS database,
    regexp_replace(CASE WHEN starts_with(r2, '"') THEN replace(regexp_extract(r2, '^"((?:[^"]|"")*)"', 1), '""', '"') || regexp_extract(r2, '^"(?:[^"]|"")*"(.*)$', 1) ELSE r2 END, '^[ \t]+|[ \t]+$', '', 'g') AS tabla,
    regexp_replace(CASE WHEN starts_with(rest, '"') AND regexp_matches(rest, '^"(?:[^"]|"")*"')
              THEN CASE WHEN starts_with(regexp_extract(rest, '^("(?:[^"]|"")*"(?:[^",][^,]*)?)', 1), '"') THEN replace(regexp_extract(regexp_extract(rest, '^("(?:[^"]|"")*"(?:[^",][^,]*)?)', 1), '^"((?:[^"]|"")*)"', 1), '""', '"') || regexp_extract(regexp_extract(rest, '^("(?:[^"]|"")*"(?:[^",][^,]*)?)', 1), '^"(?:[^"]|"")*"(.*)$', 1) ELSE regexp_extract(rest, '^("(?:[^"]|"")*"(?:[^",][^,]*)?)', 1) END
              WHEN starts_with(rest, '"') THEN replace(substr(rest, 2), '""', '"')
              ELSE split_part(rest, ',', 1) END, '^[ \t]+|[ \t]+$', '', 'g') AS raw3
  FROM split
), cls AS (
  SELECT *,
    CASE WHEN t = '' THEN 'blank' WHEN lower(first_field) = 'database' THEN 'header'
         WHEN NOT has3 THEN 'short_row' WHEN database = '' OR tabla = '' THEN 'blank_key'
         ELSE 'ok' END AS kind,
    regexp_replace(regexp_replace(regexp_replace(raw3, '([0-9])[,_]([0-9])', '\1\2', 'g'),
      '([0-9])[,_]([0-9])', '\1\2', 'g'), '([0-9])[,_]([0-9])', '\1\2', 'g') AS digits
  FROM dec
), parsed AS (
  SELECT line_id, periodo, database, tabla,
         coalesce(CASE WHEN regexp_matches(digits, '^[+-]?[0-9]+$') THEN try_cast(digits AS BIGINT) END, 0) AS unloaded,
         CASE WHEN regexp_matches(digits, '^[+-]?[0-9]+$') THEN try_cast(digits AS BIGINT) END IS NULL AS count_coerced
  FROM cls WHERE kind = 'ok'
), listed AS (SELECT DISTINCT esquema, tabla FROM landed_tables),
landed AS (SELECT esquema, tabla, count(*) AS n FROM landed_rows GROUP BY esquema, tabla),
counts AS (
  SELECT coalesce(l.esquema, r.esquema) AS esquema, coalesce(l.tabla, r.tabla) AS tabla,
         CAST(coalesce(r.n, 0) AS BIGINT) AS row_count
  FROM listed l FULL JOIN landed r ON l.esquema = r.esquema AND l.tabla = r.tabla
), recon AS (
  SELECT p.line_id, 'insumos_' || p.periodo AS esquema, p.database, p.tabla, p.unloaded,
         CAST(coalesce(c.row_count, 0) AS BIGINT) AS copied,
         p.unloaded - coalesce(c.row_count, 0) AS diferencia,
         CASE WHEN p.unloaded - coalesce(c.row_count, 0) = 0 THEN 'OK' ELSE 'DISCREPANCIA' END AS estatus,
         CASE WHEN c.row_count IS NULL THEN 'Tabla no encontrada en insumos_' || p.periodo END AS observaciones
  FROM parsed p LEFT JOIN counts c ON c.esquema = 'insumos_' || p.periodo AND c.tabla = p.tabla
),
marked AS (SELECT *, max(line_id) OVER (PARTITION BY esquema, database, tabla) AS last_id FROM recon),
v AS (
  SELECT line_id, esquema, database, tabla, 'null_field' AS violation FROM marked
   WHERE database IS NULL OR tabla IS NULL OR unloaded IS NULL OR copied IS NULL
  UNION ALL SELECT line_id, esquema, database, tabla, 'too_long' FROM marked
   WHERE length(database) > 100 OR length(tabla) > 200
  UNION ALL SELECT line_id, esquema, database, tabla, 'bad_status' FROM marked
   WHERE estatus IS NULL OR estatus NOT IN ('PENDIENTE', 'OK', 'DISCREPANCIA')
  UNION ALL SELECT line_id, esquema, database, tabla, 'duplicate_key' FROM marked WHERE line_id < last_id
)
SELECT * FROM v
