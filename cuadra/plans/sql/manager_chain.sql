-- Each user's reporting line walked to its top.
WITH RECURSIVE nodes AS (SELECT doc_id AS id, id_reporta_a AS parent FROM gov_users),
walk AS (
  SELECT id AS start, id AS cur, [id] AS path FROM nodes
  UNION ALL
  SELECT w.start, p.id, list_append(w.path, p.id)
  FROM walk w JOIN nodes c ON c.id = w.cur JOIN nodes p ON p.id = c.parent
  WHERE NOT list_contains(w.path, p.id)
), ends AS (
  SELECT start, arg_max(path, len(path)) AS path FROM walk GROUP BY start
), chains AS (
  SELECT e.start AS id, s.parent AS own_parent, e.path, e.path[len(e.path)] AS last, l.parent AS last_parent,
         CASE WHEN l.parent IS NULL OR l.parent = '' THEN 'root'
              WHEN l.parent NOT IN (SELECT id FROM nodes) THEN 'missing' ELSE 'cycle' END AS state,
         l.parent = e.start AS on_cycle
  FROM ends e JOIN nodes s ON s.id = e.start JOIN nodes l ON l.id = e.path[len(e.path)]
)
SELECT id AS id_usuario, CAST(len(path) - 1 AS INTEGER) AS niveles, last AS cima,
       CASE state WHEN 'root' THEN 'ok' WHEN 'missing' THEN 'roto' ELSE 'ciclo' END AS estado
FROM chains
