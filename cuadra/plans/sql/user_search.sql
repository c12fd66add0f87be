-- User search with every parameter unset.
SELECT doc_id AS id_usuario FROM gov_users
