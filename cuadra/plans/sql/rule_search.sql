-- Server-side rule search with every parameter unset.
SELECT doc_id AS id_incidencia FROM quality_rules
