-- Final running counts per period and table after every landed row arrived.
SELECT esquema, tabla, count(*) AS row_count,
       count(*) FILTER (WHERE loaded_at > try_strptime(regexp_extract(esquema, '^insumos_([0-9]{6})$', 1) || '01', '%Y%m%d')
                        + INTERVAL 1 MONTH + INTERVAL 8 HOUR) AS late_rows,
       max(loaded_at) AS last_loaded_at
FROM landed_rows GROUP BY esquema, tabla
