-- Consecutive folios for new-request changes per year.
WITH nums AS (
  SELECT CAST(regexp_extract(doc_id, '^PED-([0-9]{4})-([0-9]+)$', 1) AS INTEGER) AS anio,
         try_cast(regexp_extract(doc_id, '^PED-([0-9]{4})-([0-9]+)$', 2) AS BIGINT) AS seq
  FROM work_requests WHERE regexp_matches(doc_id, '^PED-([0-9]{4})-([0-9]+)$')
), maxima AS (SELECT anio, max(seq) AS max_seq FROM nums GROUP BY anio),
new AS (
  SELECT change_id, CAST(year(received_at) AS INTEGER) AS anio,
         row_number() OVER (PARTITION BY year(received_at) ORDER BY change_id) AS k
  FROM register_changes WHERE register = 'pedimentos' AND action = 'CREATE'
)
SELECT n.change_id, n.anio, printf('PED-%d-%03d', n.anio, coalesce(m.max_seq, 0) + n.k) AS folio
FROM new n LEFT JOIN maxima m USING (anio)
