-- DuckDB statement of the customer lifetime value report, used to check it.
WITH s AS (SELECT tenure, CAST(COALESCE((lower(strip_accents(Churn)) = 'yes'), false) AS INTEGER) AS churned FROM subscribers WHERE tenure IS NOT NULL),
t AS (SELECT CAST(range AS INTEGER) AS tenure FROM range(0, (SELECT MAX(tenure) FROM s) + 1)),
c AS (SELECT t.tenure, (SELECT COUNT(*) FROM s WHERE s.tenure >= t.tenure) AS at_risk,
  (SELECT COALESCE(SUM(churned), 0) FROM s WHERE s.tenure = t.tenure) AS events FROM t),
curve AS (
SELECT tenure, at_risk, events, CASE WHEN at_risk > 0 THEN events / at_risk END AS hazard,
  product(CASE WHEN at_risk > 0 THEN 1 - events / at_risk ELSE 1 END) OVER (ORDER BY tenure) AS survival
FROM c
),
rem AS (SELECT tenure, CASE WHEN survival > 0 THEN COALESCE(SUM(survival) OVER (ORDER BY tenure DESC ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) / survival END AS expected_remaining_months FROM curve)
SELECT b.customerID, b.tenure, b.MonthlyCharges, rem.expected_remaining_months,
  CAST(round(CAST(b.MonthlyCharges AS DOUBLE) * rem.expected_remaining_months, 2) AS DECIMAL(38,2)) AS lifetime_value
FROM subscribers b LEFT JOIN rem ON rem.tenure = b.tenure
WHERE b.tenure IS NOT NULL AND lower(strip_accents(b.Churn)) IS DISTINCT FROM 'yes'
