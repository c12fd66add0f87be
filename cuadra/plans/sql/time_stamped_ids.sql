-- Supplied ids kept, missing ones built from the arrival time.
SELECT change_id, 'cifras_' || strftime(received_at, '%Y%m%d_%H%M%S') AS run_id,
       CASE WHEN NOT (doc_id IS NULL OR regexp_replace(doc_id, '^\s+|\s+$', '', 'g') = '') THEN doc_id
            WHEN register = 'incidencias' THEN 'INC-' || strftime(received_at, '%y%m%d%H%M%S')
            WHEN register = 'pedimentos' THEN 'PED-' || strftime(received_at, '%Y') || '-' || strftime(received_at, '%H%M%S')
            ELSE 'ID-' || strftime(received_at, '%Y%m%d%H%M%S') END AS new_id
FROM register_changes
