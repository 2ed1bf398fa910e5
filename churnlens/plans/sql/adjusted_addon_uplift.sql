-- DuckDB statement of the adjusted add-on uplift report, used to check it.
WITH v AS (SELECT DISTINCT column_name, value FROM known_values),
r AS (
  SELECT COALESCE(c.value, Contract) AS contract, COALESCE(i.value, InternetService) AS internet,
    CASE WHEN MonthlyCharges < 30 THEN 1 WHEN MonthlyCharges < 60 THEN 2 WHEN MonthlyCharges < 90 THEN 3 ELSE 4 END AS price_band,
    CASE WHEN tenure <= 1 THEN 1 WHEN tenure <= 5 THEN 2 WHEN tenure <= 11 THEN 3 WHEN tenure <= 23 THEN 4 WHEN tenure <= 47 THEN 5 ELSE 6 END AS tenure_band,
    lower(strip_accents(Churn)) IS NOT DISTINCT FROM 'yes' AS gone, OnlineSecurity, OnlineBackup, DeviceProtection, TechSupport, StreamingTV, StreamingMovies
  FROM subscribers
  LEFT JOIN v AS c ON c.column_name = 'Contract' AND lower(strip_accents(c.value)) = lower(strip_accents(Contract))
  LEFT JOIN v AS i ON i.column_name = 'InternetService' AND lower(strip_accents(i.value)) = lower(strip_accents(InternetService))
),
f AS (
  SELECT contract, internet, price_band, tenure_band, gone, 'OnlineSecurity' AS feature, lower(strip_accents(OnlineSecurity)) IS NOT DISTINCT FROM 'yes' AS has FROM r
  UNION ALL SELECT contract, internet, price_band, tenure_band, gone, 'OnlineBackup' AS feature, lower(strip_accents(OnlineBackup)) IS NOT DISTINCT FROM 'yes' AS has FROM r
  UNION ALL SELECT contract, internet, price_band, tenure_band, gone, 'DeviceProtection' AS feature, lower(strip_accents(DeviceProtection)) IS NOT DISTINCT FROM 'yes' AS has FROM r
  UNION ALL SELECT contract, internet, price_band, tenure_band, gone, 'TechSupport' AS feature, lower(strip_accents(TechSupport)) IS NOT DISTINCT FROM 'yes' AS has FROM r
  UNION ALL SELECT contract, internet, price_band, tenure_band, gone, 'StreamingTV' AS feature, lower(strip_accents(StreamingTV)) IS NOT DISTINCT FROM 'yes' AS has FROM r
  UNION ALL SELECT contract, internet, price_band, tenure_band, gone, 'StreamingMovies' AS feature, lower(strip_accents(StreamingMovies)) IS NOT DISTINCT FROM 'yes' AS has FROM r
),
g AS (
  SELECT feature, COUNT(*) FILTER (WHERE has) AS w, COUNT(*) FILTER (WHERE NOT has) AS v,
    COUNT(*) FILTER (WHERE has AND gone) AS kw, COUNT(*) FILTER (WHERE NOT has AND gone) AS kv
  FROM f GROUP BY feature, contract, internet, price_band, tenure_band
),
a AS (
  SELECT feature, CAST(SUM(w) AS BIGINT) AS w, CAST(SUM(v) AS BIGINT) AS v, CAST(SUM(kw) AS BIGINT) AS kw, CAST(SUM(kv) AS BIGINT) AS kv,
    CAST(COALESCE(SUM(w + v) FILTER (WHERE w > 0 AND v > 0), 0) AS BIGINT) AS compared,
    SUM((kw / w - kv / v) * w * v / (w + v)) FILTER (WHERE w > 0 AND v > 0) / SUM(w * v / (w + v)) FILTER (WHERE w > 0 AND v > 0) AS adjusted_uplift
  FROM g GROUP BY feature
)
SELECT feature, w AS users_with,
  CAST(sign(kw * v - kv * w) * ((20000 * abs(kw * v - kv * w) + w * v) // (2 * NULLIF(w * v, 0))) * 0.0001 AS DECIMAL(10,4)) AS uplift,
  compared, adjusted_uplift
FROM a
