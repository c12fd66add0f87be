-- Whole days since detection.
SELECT doc_id AS id_bitacora, CAST(coalesce(trunc((epoch_us(TIMESTAMP '2025-01-01 08:00:00') - epoch_us(CASE WHEN regexp_matches(fec_deteccion, '^\d{4}-\d{2}-\d{2}(T\d{2}:\d{2}:\d{2}(\.\d+)?Z?)?$') THEN try_cast(regexp_replace(fec_deteccion, 'Z$', '') AS TIMESTAMP) END)) / 86400000000), 0) AS INTEGER) AS antiguedad FROM incidents
