-- Each create: accepted, or refused as a duplicate key.
WITH ch AS (
  SELECT * FROM register_changes
  WHERE action = 'CREATE' AND register IN ('incidencias', 'pedimentos', 'reglas') AND doc_id IS NOT NULL
), stored AS (
  SELECT 'incidencias' AS register, doc_id FROM incidents UNION SELECT 'pedimentos', doc_id FROM work_requests
  UNION SELECT 'reglas', doc_id FROM quality_rules
)
SELECT change_id, register AS registro, doc_id,
       CASE WHEN EXISTS (SELECT 1 FROM stored s WHERE s.register = ch.register AND s.doc_id = ch.doc_id)
              OR change_id > min(change_id) OVER (PARTITION BY register, doc_id) THEN 'duplicate_key'
            ELSE 'accepted' END AS outcome
FROM ch
