-- Policies with the most distinct landed row ids.
WITH p AS (
  SELECT poliza_id, count(DISTINCT row_id) AS rows, count(DISTINCT tabla) AS tables
  FROM landed_rows WHERE poliza_id IS NOT NULL GROUP BY poliza_id
)
SELECT CAST(row_number() OVER (ORDER BY rows DESC, poliza_id) AS INTEGER) AS rank, poliza_id,
       CAST(rows AS BIGINT) AS rows, CAST(tables AS BIGINT) AS tables
FROM p ORDER BY rows DESC, poliza_id LIMIT 20
