-- The request forest in depth-first pre-order.
WITH RECURSIVE nodes AS (SELECT doc_id AS id, id_pedimento_padre AS parent FROM work_requests),
t AS (
  SELECT id, [id] AS path FROM nodes WHERE parent IS NULL OR parent = ''
  UNION ALL
  SELECT c.id, list_append(t.path, c.id) FROM t JOIN nodes c ON c.parent = t.id
)
SELECT id AS id_pedimento, CAST(len(path) - 1 AS INTEGER) AS nivel,
       id IN (SELECT parent FROM nodes WHERE parent IS NOT NULL) AS tiene_hijos,
       row_number() OVER (ORDER BY path) AS posicion
FROM t
