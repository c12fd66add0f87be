-- What each run stored for each control key, with the change since the key's previous run.
WITH last AS (
  SELECT * FROM control_runs
  QUALIFY row_number() OVER (PARTITION BY esquema, database, tabla, pipeline_run_id ORDER BY entry_id DESC) = 1
)
SELECT esquema, database, tabla, pipeline_run_id, CAST(row_number() OVER w AS INT) AS run_no, fecha_ejecucion, unloaded, copied,
       unloaded - copied AS diferencia, estatus, observaciones,
       unloaded - lag(unloaded) OVER w AS cambio_unloaded, copied - lag(copied) OVER w AS cambio_copied
FROM last
WINDOW w AS (PARTITION BY esquema, database, tabla ORDER BY fecha_ejecucion, entry_id)
