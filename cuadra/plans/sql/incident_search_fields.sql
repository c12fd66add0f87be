-- Browser-side incident search with every parameter unset.
SELECT doc_id AS id_bitacora FROM incidents
