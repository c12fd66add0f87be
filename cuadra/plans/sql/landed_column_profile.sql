-- Profile of each loaded table's business columns.
WITH r AS (SELECT DISTINCT * FROM landed_rows)
SELECT esquema, tabla, 'poliza_id' AS columna, count(*) AS filas, count(*) - count(poliza_id) AS nulos,
       CAST(count(*) FILTER (WHERE trim(poliza_id, ' ' || chr(9)) = '') AS BIGINT) AS vacios, count(DISTINCT poliza_id) AS distintos,
       CAST(min(poliza_id) AS VARCHAR) AS minimo, CAST(max(poliza_id) AS VARCHAR) AS maximo
FROM r GROUP BY esquema, tabla
UNION ALL
SELECT esquema, tabla, 'rfc' AS columna, count(*) AS filas, count(*) - count(rfc) AS nulos,
       CAST(count(*) FILTER (WHERE trim(rfc, ' ' || chr(9)) = '') AS BIGINT) AS vacios, count(DISTINCT rfc) AS distintos,
       CAST(min(rfc) AS VARCHAR) AS minimo, CAST(max(rfc) AS VARCHAR) AS maximo
FROM r GROUP BY esquema, tabla
UNION ALL
SELECT esquema, tabla, 'linea_negocio' AS columna, count(*) AS filas, count(*) - count(linea_negocio) AS nulos,
       CAST(count(*) FILTER (WHERE trim(linea_negocio, ' ' || chr(9)) = '') AS BIGINT) AS vacios, count(DISTINCT linea_negocio) AS distintos,
       CAST(min(linea_negocio) AS VARCHAR) AS minimo, CAST(max(linea_negocio) AS VARCHAR) AS maximo
FROM r GROUP BY esquema, tabla
UNION ALL
SELECT esquema, tabla, 'ramo' AS columna, count(*) AS filas, count(*) - count(ramo) AS nulos,
       CAST(count(*) FILTER (WHERE trim(ramo, ' ' || chr(9)) = '') AS BIGINT) AS vacios, count(DISTINCT ramo) AS distintos,
       CAST(min(ramo) AS VARCHAR) AS minimo, CAST(max(ramo) AS VARCHAR) AS maximo
FROM r GROUP BY esquema, tabla
UNION ALL
SELECT esquema, tabla, 'subramo' AS columna, count(*) AS filas, count(*) - count(subramo) AS nulos,
       CAST(count(*) FILTER (WHERE trim(subramo, ' ' || chr(9)) = '') AS BIGINT) AS vacios, count(DISTINCT subramo) AS distintos,
       CAST(min(subramo) AS VARCHAR) AS minimo, CAST(max(subramo) AS VARCHAR) AS maximo
FROM r GROUP BY esquema, tabla
UNION ALL
SELECT esquema, tabla, 'cve_producto' AS columna, count(*) AS filas, count(*) - count(cve_producto) AS nulos,
       CAST(count(*) FILTER (WHERE trim(cve_producto, ' ' || chr(9)) = '') AS BIGINT) AS vacios, count(DISTINCT cve_producto) AS distintos,
       CAST(min(cve_producto) AS VARCHAR) AS minimo, CAST(max(cve_producto) AS VARCHAR) AS maximo
FROM r GROUP BY esquema, tabla
UNION ALL
SELECT esquema, tabla, 'fec_emision' AS columna, count(*) AS filas, count(*) - count(fec_emision) AS nulos,
       CAST(0 AS BIGINT) AS vacios, count(DISTINCT fec_emision) AS distintos,
       CAST(min(fec_emision) AS VARCHAR) AS minimo, CAST(max(fec_emision) AS VARCHAR) AS maximo
FROM r GROUP BY esquema, tabla
UNION ALL
SELECT esquema, tabla, 'prima_centavos' AS columna, count(*) AS filas, count(*) - count(prima_centavos) AS nulos,
       CAST(0 AS BIGINT) AS vacios, count(DISTINCT prima_centavos) AS distintos,
       CAST(min(prima_centavos) AS VARCHAR) AS minimo, CAST(max(prima_centavos) AS VARCHAR) AS maximo
FROM r GROUP BY esquema, tabla
