-- Documents whose stored key is null or differs from the document id.
SELECT 'incidencias' AS registro, doc_id, id_bitacora AS stored_key,
       CASE WHEN id_bitacora IS NULL THEN 'missing' ELSE 'different' END AS key_status
FROM incidents WHERE id_bitacora IS NULL OR id_bitacora <> doc_id
UNION ALL SELECT 'pedimentos', doc_id, id_pedimento, CASE WHEN id_pedimento IS NULL THEN 'missing' ELSE 'different' END
FROM work_requests WHERE id_pedimento IS NULL OR id_pedimento <> doc_id
UNION ALL SELECT 'reglas', doc_id, id_incidencia, CASE WHEN id_incidencia IS NULL THEN 'missing' ELSE 'different' END
FROM quality_rules WHERE id_incidencia IS NULL OR id_incidencia <> doc_id
UNION ALL SELECT 'usuarios', doc_id, id_usuario, CASE WHEN id_usuario IS NULL THEN 'missing' ELSE 'different' END
FROM gov_users WHERE id_usuario IS NULL OR id_usuario <> doc_id
