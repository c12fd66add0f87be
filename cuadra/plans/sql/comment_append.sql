-- Non-blank comments with the server time stamped on new ones.
SELECT id_comentario, id_pedimento, id_usuario_emisor, texto, coalesce(fec_hora, TIMESTAMP '2025-01-01 08:00:00') AS fec_hora
FROM request_comments WHERE NOT (texto IS NULL OR regexp_replace(texto, '^\s+|\s+$', '', 'g') = '')
