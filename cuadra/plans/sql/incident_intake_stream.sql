-- Final accepted new incidents per day and severity after the whole feed.
WITH ch AS (
  SELECT * FROM register_changes
  WHERE register = 'incidencias' AND action = 'CREATE' AND doc_id IS NOT NULL
    AND doc_id NOT IN (SELECT doc_id FROM incidents WHERE doc_id IS NOT NULL)
  QUALIFY row_number() OVER (PARTITION BY doc_id ORDER BY change_id) = 1
)
SELECT CAST(received_at AS DATE) AS dia,
       CASE WHEN json_valid(payload) THEN json_extract_string(payload, '$.severidad') END AS severidad,
       count(*) AS altas
FROM ch GROUP BY 1, 2
