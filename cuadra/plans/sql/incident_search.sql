-- Server-side incident search with every parameter unset, by severity priority.
SELECT doc_id AS id_bitacora, severidad, CAST(CASE severidad WHEN 'ALTA' THEN 0 WHEN 'MEDIA' THEN 1 WHEN 'BAJA' THEN 2 WHEN 'ADVERTENCIA' THEN 3 ELSE 99 END AS INTEGER) AS prioridad,
       row_number() OVER (ORDER BY CASE severidad WHEN 'ALTA' THEN 0 WHEN 'MEDIA' THEN 1 WHEN 'BAJA' THEN 2 WHEN 'ADVERTENCIA' THEN 3 ELSE 99 END, doc_id) AS posicion
FROM incidents
