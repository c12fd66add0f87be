-- Each request's comments in thread order.
SELECT id_pedimento, id_comentario, fec_hora,
       row_number() OVER (PARTITION BY id_pedimento ORDER BY fec_hora ASC NULLS LAST, id_comentario) AS posicion,
       count(*) OVER (PARTITION BY id_pedimento) AS n_comentarios
FROM request_comments
