-- DuckDB statement of the churn by price and internet report, used to check it.
WITH s AS (
  SELECT
    CASE WHEN lower(strip_accents(InternetService)) = 'dsl' THEN 'DSL'
         WHEN lower(strip_accents(InternetService)) = 'fiber optic' THEN 'Fiber optic'
         WHEN lower(strip_accents(InternetService)) = 'no' THEN 'No' ELSE InternetService END AS InternetService,
    CASE WHEN MonthlyCharges < 30 THEN '<30' WHEN MonthlyCharges < 60 THEN '30–59'
         WHEN MonthlyCharges < 90 THEN '60–89' ELSE '90+' END AS price_band,
    CASE WHEN lower(strip_accents(Churn)) = 'yes' THEN 1 ELSE 0 END AS churned
  FROM subscribers
)
SELECT InternetService, price_band, COUNT(*) AS customers, SUM(churned) AS customers_churn,
  CAST(CAST((20000 * SUM(churned) + COUNT(*)) // (2 * NULLIF(COUNT(*), 0)) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(10,2)) AS churn_rate
FROM s GROUP BY InternetService, price_band
ORDER BY InternetService, CASE price_band WHEN '<30' THEN 1 WHEN '30–59' THEN 2 WHEN '60–89' THEN 3 ELSE 4 END
