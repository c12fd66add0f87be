-- Full user export as text columns.
SELECT doc_id AS "ID Usuario", nombre_completo AS "Nombre", coalesce(correo_electronico, '') AS "Email",
       coalesce(rol_jerarquico, 'ANALISTA') AS "Rol", coalesce(id_reporta_a, '') AS "Reporta A",
       coalesce(array_to_string(list_transform(coalesce(responsabilidades, []),
         lambda r: '[' || coalesce(r.linea_negocio, 'General') || '-' || coalesce(r.ramo, 'General') || ']'), '; '), '') AS "Lineas_Asignadas",
       CASE WHEN activo THEN 'ACTIVO' ELSE 'INACTIVO' END AS "Status"
FROM gov_users WHERE nombre_completo IS NOT NULL
