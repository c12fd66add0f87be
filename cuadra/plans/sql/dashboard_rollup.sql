-- Incident counts from the grand total down to product.
SELECT CAST(4 - grouping(linea_negocio) - grouping(ramo) - grouping(sub_ramo) - grouping(cve_producto) AS INTEGER) AS nivel,
       linea_negocio, ramo, sub_ramo, cve_producto, count(*) AS incidentes
FROM incidents GROUP BY ROLLUP (linea_negocio, ramo, sub_ramo, cve_producto)
