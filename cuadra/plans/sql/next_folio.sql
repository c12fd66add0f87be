-- Next request id per year.
WITH nums AS (
  SELECT CAST(regexp_extract(doc_id, '^PED-([0-9]{4})-([0-9]+)$', 1) AS INTEGER) AS anio,
         try_cast(regexp_extract(doc_id, '^PED-([0-9]{4})-([0-9]+)$', 2) AS BIGINT) AS seq
  FROM work_requests WHERE regexp_matches(doc_id, '^PED-([0-9]{4})-([0-9]+)$')
), maxima AS (SELECT anio, max(seq) AS max_seq FROM nums GROUP BY anio), years AS (SELECT unnest([2023, 2024, 2025, 2026]) AS anio)
SELECT y.anio, CAST(coalesce(m.max_seq, 0) AS BIGINT) AS max_seq,
       printf('PED-%d-%03d', y.anio, coalesce(m.max_seq, 0) + 1) AS nuevo_id
FROM years y LEFT JOIN maxima m USING (anio)
