-- DuckDB statement of the survival curve per contract type, used to check it.
WITH s AS (SELECT CASE lower(strip_accents(Contract)) WHEN 'month-to-month' THEN 'Month-to-month' WHEN 'one year' THEN 'One year' WHEN 'two year' THEN 'Two year' ELSE Contract END AS Contract,
  tenure, CAST(COALESCE((lower(strip_accents(Churn)) = 'yes'), false) AS INTEGER) AS churned FROM subscribers WHERE tenure IS NOT NULL),
t AS (SELECT Contract, CAST(unnest(range(0, MAX(tenure) + 1)) AS INTEGER) AS tenure FROM s GROUP BY Contract),
c AS (SELECT t.Contract, t.tenure, (SELECT COUNT(*) FROM s WHERE s.Contract = t.Contract AND s.tenure >= t.tenure) AS at_risk,
  (SELECT COALESCE(SUM(churned), 0) FROM s WHERE s.Contract = t.Contract AND s.tenure = t.tenure) AS events FROM t)
SELECT Contract, tenure, at_risk, events, events / at_risk AS hazard,
  product(1 - events / at_risk) OVER (PARTITION BY Contract ORDER BY tenure) AS survival
FROM c
