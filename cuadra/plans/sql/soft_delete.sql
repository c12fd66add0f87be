-- Close and delete requests as soft deletes.
WITH stored AS (
  SELECT 'incidencias' AS register, doc_id, status FROM incidents
  UNION ALL SELECT 'pedimentos', doc_id, status FROM work_requests
  UNION ALL SELECT 'reglas', doc_id, status FROM quality_rules
  UNION ALL SELECT 'usuarios', doc_id, status FROM gov_users
),
ch AS (
  SELECT register, doc_id, max(received_at) AS fecha FROM register_changes
  WHERE action IN ('CLOSE', 'DELETE') AND doc_id IS NOT NULL GROUP BY register, doc_id
)
SELECT ch.register AS registro, ch.doc_id, false AS activo,
       CASE ch.register WHEN 'incidencias' THEN 'CERRADA-MANUAL' WHEN 'pedimentos' THEN 'CANCELADO'
                        WHEN 'reglas' THEN 'INACTIVO' ELSE s.status END AS status, ch.fecha
FROM ch JOIN stored s ON s.register = ch.register AND s.doc_id = ch.doc_id
