-- The published control rows of period 202412 before counting.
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
),
keys AS (SELECT DISTINCT database, tabla FROM parsed WHERE periodo = '202412')
SELECT esquema, database, tabla, unloaded, copied, unloaded - copied AS diferencia, estatus, fecha_ejecucion,
       pipeline_run_id, observaciones
FROM control_totals WHERE esquema = 'insumos_202412'
UNION ALL
SELECT 'insumos_202412', k.database, k.tabla, 0, 0, 0, 'PENDIENTE', TIMESTAMP '2025-01-01 08:00:00', NULL, NULL
FROM keys k
WHERE NOT EXISTS (SELECT 1 FROM control_totals s WHERE s.esquema = 'insumos_202412'
                  AND s.database = k.database AND s.tabla = k.tabla)
