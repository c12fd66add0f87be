-- Recount of tables with rows that landed more than once.
WITH sent AS (
  SELECT row_id, count(*) AS n FROM landed_row_batches b
  WHERE batch_id = (SELECT min(batch_id) FROM landed_row_batches m WHERE m.row_id = b.row_id) GROUP BY row_id
), landed AS (
  SELECT esquema, tabla, row_id, count(*) AS c FROM landed_rows GROUP BY ALL
), kept AS (
  SELECT esquema, tabla, c, CASE WHEN n IS NULL OR n > c THEN c ELSE n END AS k FROM landed LEFT JOIN sent USING (row_id)
)
SELECT esquema, tabla, CAST(sum(c) AS BIGINT) AS total_rows, CAST(sum(c - k) AS BIGINT) AS purged_rows,
       CAST(sum(k - 1) AS BIGINT) AS source_repeats, CAST(sum(k) AS BIGINT) AS clean_rows
FROM kept GROUP BY esquema, tabla HAVING max(c) > 1
