-- Server-side request search with every parameter unset.
SELECT doc_id AS id_pedimento FROM work_requests
