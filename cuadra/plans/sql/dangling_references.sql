-- Stored links between registers that name no document.
WITH links AS (
  SELECT 'incidents' AS origen, doc_id AS id_origen, 'id_pedimento_ref' AS campo, id_pedimento_ref AS valor, 'req' AS tgt FROM incidents
  UNION ALL SELECT 'request_comments', id_comentario, 'id_pedimento', id_pedimento, 'req' FROM request_comments
  UNION ALL SELECT 'work_requests', doc_id, 'id_responsable', id_responsable, 'user' FROM work_requests
  UNION ALL SELECT 'work_requests', doc_id, 'usuarios_involucrados', unnest(usuarios_involucrados), 'user' FROM work_requests
  UNION ALL SELECT 'incidents', doc_id, 'usuario_atencion', usuario_atencion, 'user' FROM incidents
  UNION ALL SELECT 'gov_users', doc_id, 'id_reporta_a', id_reporta_a, 'user' FROM gov_users
)
SELECT DISTINCT origen, id_origen, campo, valor FROM links l
WHERE valor IS NOT NULL AND valor <> ''
  AND NOT (tgt = 'req' AND valor IN (SELECT doc_id FROM work_requests WHERE doc_id IS NOT NULL))
  AND NOT (tgt = 'user' AND valor IN (SELECT doc_id FROM gov_users WHERE doc_id IS NOT NULL))
