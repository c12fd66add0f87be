-- Per period totals of the stored control table.
SELECT esquema, count(*) AS total_tablas, count(*) FILTER (WHERE unloaded = copied) AS tablas_ok,
       count(*) FILTER (WHERE unloaded <> copied) AS tablas_dif,
       CAST(coalesce(sum(unloaded), 0) AS BIGINT) AS total_unloaded,
       CAST(coalesce(sum(copied), 0) AS BIGINT) AS total_copied,
       CAST(coalesce(sum(unloaded - copied), 0) AS BIGINT) AS total_diferencia
FROM control_totals GROUP BY esquema
