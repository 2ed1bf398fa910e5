-- DuckDB statement of the churn by addon count report, used to check it.
WITH s AS (
  SELECT
    CAST(COALESCE(lower(strip_accents(OnlineSecurity)) = 'yes', false) AS INTEGER)
      + CAST(COALESCE(lower(strip_accents(OnlineBackup)) = 'yes', false) AS INTEGER)
      + CAST(COALESCE(lower(strip_accents(DeviceProtection)) = 'yes', false) AS INTEGER)
      + CAST(COALESCE(lower(strip_accents(TechSupport)) = 'yes', false) AS INTEGER)
      + CAST(COALESCE(lower(strip_accents(StreamingTV)) = 'yes', false) AS INTEGER)
      + CAST(COALESCE(lower(strip_accents(StreamingMovies)) = 'yes', false) AS INTEGER) AS addons,
    CASE WHEN lower(strip_accents(Churn)) = 'yes' THEN 1 ELSE 0 END AS churned
  FROM subscribers
)
SELECT addons, COUNT(*) AS customers, SUM(churned) AS customers_churn,
  CAST(CAST((20000 * SUM(churned) + COUNT(*)) // (2 * NULLIF(COUNT(*), 0)) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(10,2)) AS churn_rate
FROM s GROUP BY addons
ORDER BY addons
