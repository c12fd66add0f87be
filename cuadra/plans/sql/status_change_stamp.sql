-- Whether each incident update really changes the status.
WITH c AS (
  SELECT change_id, doc_id, received_at, coalesce((CASE WHEN (CASE WHEN json_valid(payload) THEN json_type(payload) = 'OBJECT' ELSE false END) THEN json_extract_string(payload, '$.status') END), 'DETECTADA') AS new_status
  FROM register_changes
  WHERE register = 'incidencias' AND action = 'UPDATE' AND doc_id IS NOT NULL AND (CASE WHEN json_valid(payload) THEN json_type(payload) = 'OBJECT' ELSE false END)
)
SELECT c.change_id, c.doc_id AS id_bitacora, i.status AS old_status, c.new_status,
       c.new_status IS DISTINCT FROM i.status AS changed,
       CASE WHEN c.new_status IS DISTINCT FROM i.status THEN c.received_at ELSE CASE WHEN regexp_matches(i.fec_actualizacion, '^\d{4}-\d{2}-\d{2}(T\d{2}:\d{2}:\d{2}(\.\d+)?Z?)?$') THEN try_cast(regexp_replace(i.fec_actualizacion, 'Z$', '') AS TIMESTAMP) END END AS fec_status
FROM c JOIN incidents i ON i.doc_id = c.doc_id
