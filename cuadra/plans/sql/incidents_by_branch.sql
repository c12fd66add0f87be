-- Incident count and share per branch.
SELECT ramo, count(*) AS n, count(*) / sum(count(*)) OVER () AS share FROM incidents GROUP BY ramo
