-- DuckDB statement of the churn by tenure and contract report, used to check it.
WITH s AS (
  SELECT
    CASE WHEN lower(strip_accents(Contract)) = 'month-to-month' THEN 'Month-to-month'
         WHEN lower(strip_accents(Contract)) = 'one year' THEN 'One year'
         WHEN lower(strip_accents(Contract)) = 'two year' THEN 'Two year' ELSE Contract END AS Contract,
    CASE WHEN tenure <= 1 THEN '0–1' WHEN tenure <= 5 THEN '2–5' WHEN tenure <= 11 THEN '6–11'
         WHEN tenure <= 23 THEN '12–23' WHEN tenure <= 47 THEN '24–47' ELSE '48+' END AS tenure_band,
    CASE WHEN lower(strip_accents(Churn)) = 'yes' THEN 1 ELSE 0 END AS churned
  FROM subscribers
)
SELECT Contract, tenure_band, COUNT(*) AS customers, SUM(churned) AS customers_churn,
  CAST(CAST((20000 * SUM(churned) + COUNT(*)) // (2 * NULLIF(COUNT(*), 0)) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(10,2)) AS churn_rate
FROM s GROUP BY Contract, tenure_band
ORDER BY Contract, CASE tenure_band WHEN '0–1' THEN 1 WHEN '2–5' THEN 2 WHEN '6–11' THEN 3 WHEN '12–23' THEN 4 WHEN '24–47' THEN 5 ELSE 6 END
