-- Search matches plus ancestors with every parameter unset: the whole register.
SELECT doc_id AS id_pedimento, true AS es_match FROM work_requests
