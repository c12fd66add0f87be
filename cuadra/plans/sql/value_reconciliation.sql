-- Loaded values against the fields of their source lines.
WITH r AS (
  SELECT DISTINCT row_id, esquema, tabla, record, coalesce(poliza_id, '') AS p, coalesce(rfc, '') AS f,
         coalesce(ramo, '') AS m, coalesce(CAST(prima_centavos AS VARCHAR), '') AS c, string_split(record, '|') AS s
  FROM landed_rows
), v AS (
  SELECT esquema, tabla, len(s) < 5 AS broken, unnest(['poliza_id', 'rfc', 'ramo', 'prima_centavos']) AS columna,
         unnest([p, f, m, c]) AS a, unnest([s[1], s[2], s[3], s[4]]) AS b FROM r
)
SELECT esquema, tabla, columna, count(*) AS filas,
       count(*) FILTER (WHERE NOT broken AND a = b) AS iguales,
       count(*) FILTER (WHERE NOT broken AND a = '' AND b <> '') AS perdidos,
       count(*) FILTER (WHERE NOT broken AND a <> '' AND b = '') AS agregados,
       count(*) FILTER (WHERE NOT broken AND a <> '' AND b <> '' AND a <> b) AS alterados,
       count(*) FILTER (WHERE broken) AS rotas
FROM v GROUP BY ALL
