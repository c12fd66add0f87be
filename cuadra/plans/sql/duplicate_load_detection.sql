-- Tables holding repeated landed rows.
WITH copies AS (
  SELECT esquema, tabla, row_id, count(*) AS c FROM landed_rows
  GROUP BY row_id, esquema, tabla, poliza_id, rfc, linea_negocio, ramo, subramo, cve_producto, fec_emision,
           prima_centavos, record, loaded_at
), per_id AS (
  SELECT esquema, tabla, row_id, sum(c) AS n, count(*) AS d FROM copies GROUP BY esquema, tabla, row_id
), per_table AS (
  SELECT esquema, tabla, CAST(sum(n) AS BIGINT) AS total_rows, CAST(sum(d) AS BIGINT) AS distinct_rows,
         count(*) FILTER (WHERE n > 1) AS repeated_ids
  FROM per_id GROUP BY esquema, tabla
)
SELECT esquema, tabla, total_rows, distinct_rows, total_rows - distinct_rows AS extra_rows, repeated_ids
FROM per_table WHERE total_rows > distinct_rows
