-- Requests with no parent.
SELECT doc_id AS id_pedimento, titulo FROM work_requests WHERE id_pedimento_padre IS NULL OR id_pedimento_padre = ''
