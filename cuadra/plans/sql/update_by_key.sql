-- Each update: applied to a stored document, or unknown key.
WITH stored AS (
  SELECT 'incidencias' AS register, doc_id, status FROM incidents
  UNION ALL SELECT 'pedimentos', doc_id, status FROM work_requests
  UNION ALL SELECT 'reglas', doc_id, status FROM quality_rules
  UNION ALL SELECT 'usuarios', doc_id, status FROM gov_users
)
SELECT c.change_id, c.register AS registro, c.doc_id,
       CASE WHEN s.doc_id IS NOT NULL THEN 'applied' ELSE 'unknown_key' END AS outcome,
       CASE WHEN s.doc_id IS NOT NULL AND (CASE WHEN json_valid(c.payload) THEN json_type(c.payload) = 'OBJECT' ELSE false END) THEN CAST(len(json_keys(c.payload)) AS INTEGER) END AS campos
FROM register_changes c LEFT JOIN stored s ON s.register = c.register AND s.doc_id = c.doc_id
WHERE c.action = 'UPDATE' AND c.doc_id IS NOT NULL
