-- Users created or wholly replaced by upserts.
WITH w AS (
  SELECT doc_id, (CASE WHEN (CASE WHEN json_valid(payload) THEN json_type(payload) = 'OBJECT' ELSE false END) THEN json_extract_string(payload, '$.nombre_completo') END) AS nombre_completo,
         coalesce((CASE WHEN (CASE WHEN json_valid(payload) THEN json_type(payload) = 'OBJECT' ELSE false END) THEN json_extract_string(payload, '$.rol_jerarquico') END), 'ANALISTA') AS rol_jerarquico, received_at AS fec_status
  FROM register_changes
  WHERE register = 'usuarios' AND action = 'UPSERT' AND doc_id IS NOT NULL AND (CASE WHEN (CASE WHEN json_valid(payload) THEN json_type(payload) = 'OBJECT' ELSE false END) THEN json_extract_string(payload, '$.nombre_completo') END) IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY doc_id ORDER BY change_id DESC) = 1
)
SELECT coalesce(s.doc_id, w.doc_id) AS id_usuario,
       CASE WHEN w.doc_id IS NULL THEN 'stored' WHEN s.doc_id IS NOT NULL THEN 'replaced' ELSE 'created' END AS origen,
       CASE WHEN w.doc_id IS NOT NULL THEN w.nombre_completo ELSE s.nombre_completo END AS nombre_completo,
       CASE WHEN w.doc_id IS NOT NULL THEN w.rol_jerarquico ELSE s.rol_jerarquico END AS rol_jerarquico,
       CASE WHEN w.doc_id IS NOT NULL THEN w.fec_status ELSE s.fec_status END AS fec_status
FROM gov_users s FULL JOIN w ON s.doc_id = w.doc_id
