-- DuckDB statement of the churn by senior citizen report, used to check it.
WITH s AS (
  SELECT SeniorCitizen, CASE WHEN lower(strip_accents(Churn)) = 'yes' THEN 1 ELSE 0 END AS churned
  FROM subscribers
)
SELECT SeniorCitizen, COUNT(*) AS customers, SUM(churned) AS customers_churn,
  CAST(CAST((20000 * SUM(churned) + COUNT(*)) // (2 * NULLIF(COUNT(*), 0)) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(10,2)) AS churn_rate
FROM s GROUP BY SeniorCitizen
ORDER BY churn_rate DESC NULLS LAST, SeniorCitizen ASC NULLS LAST
