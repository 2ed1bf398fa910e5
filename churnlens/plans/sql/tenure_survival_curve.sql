-- DuckDB statement of the tenure survival curve report, used to check it.
WITH s AS (SELECT tenure, CAST(COALESCE((lower(strip_accents(Churn)) = 'yes'), false) AS INTEGER) AS churned FROM subscribers WHERE tenure IS NOT NULL),
t AS (SELECT CAST(range AS INTEGER) AS tenure FROM range(0, (SELECT MAX(tenure) FROM s) + 1)),
c AS (SELECT t.tenure, (SELECT COUNT(*) FROM s WHERE s.tenure >= t.tenure) AS at_risk,
  (SELECT COALESCE(SUM(churned), 0) FROM s WHERE s.tenure = t.tenure) AS events FROM t)
SELECT tenure, at_risk, events, CASE WHEN at_risk > 0 THEN events / at_risk END AS hazard,
  product(CASE WHEN at_risk > 0 THEN 1 - events / at_risk ELSE 1 END) OVER (ORDER BY tenure) AS survival
FROM c ORDER BY tenure
