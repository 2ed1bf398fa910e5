-- DuckDB statement of the addon uplift report, used to check it.
WITH s AS (
  SELECT customerID, SeniorCitizen, tenure, MonthlyCharges, TotalCharges,
    CASE WHEN lower(strip_accents(gender)) = 'female' THEN 'Female' WHEN lower(strip_accents(gender)) = 'male' THEN 'Male' ELSE gender END AS gender,
    CASE WHEN lower(strip_accents(Partner)) = 'yes' THEN 'Yes' WHEN lower(strip_accents(Partner)) = 'no' THEN 'No' ELSE Partner END AS Partner,
    CASE WHEN lower(strip_accents(Dependents)) = 'yes' THEN 'Yes' WHEN lower(strip_accents(Dependents)) = 'no' THEN 'No' ELSE Dependents END AS Dependents,
    CASE WHEN lower(strip_accents(PhoneService)) = 'yes' THEN 'Yes' WHEN lower(strip_accents(PhoneService)) = 'no' THEN 'No' ELSE PhoneService END AS PhoneService,
    CASE WHEN lower(strip_accents(MultipleLines)) = 'yes' THEN 'Yes' WHEN lower(strip_accents(MultipleLines)) = 'no' THEN 'No' WHEN lower(strip_accents(MultipleLines)) = 'no phone service' THEN 'No phone service' ELSE MultipleLines END AS MultipleLines,
    CASE WHEN lower(strip_accents(InternetService)) = 'dsl' THEN 'DSL' WHEN lower(strip_accents(InternetService)) = 'fiber optic' THEN 'Fiber optic' WHEN lower(strip_accents(InternetService)) = 'no' THEN 'No' ELSE InternetService END AS InternetService,
    CASE WHEN lower(strip_accents(OnlineSecurity)) = 'yes' THEN 'Yes' WHEN lower(strip_accents(OnlineSecurity)) = 'no' THEN 'No' WHEN lower(strip_accents(OnlineSecurity)) = 'no internet service' THEN 'No internet service' ELSE OnlineSecurity END AS OnlineSecurity,
    CASE WHEN lower(strip_accents(OnlineBackup)) = 'yes' THEN 'Yes' WHEN lower(strip_accents(OnlineBackup)) = 'no' THEN 'No' WHEN lower(strip_accents(OnlineBackup)) = 'no internet service' THEN 'No internet service' ELSE OnlineBackup END AS OnlineBackup,
    CASE WHEN lower(strip_accents(DeviceProtection)) = 'yes' THEN 'Yes' WHEN lower(strip_accents(DeviceProtection)) = 'no' THEN 'No' WHEN lower(strip_accents(DeviceProtection)) = 'no internet service' THEN 'No internet service' ELSE DeviceProtection END AS DeviceProtection,
    CASE WHEN lower(strip_accents(TechSupport)) = 'yes' THEN 'Yes' WHEN lower(strip_accents(TechSupport)) = 'no' THEN 'No' WHEN lower(strip_accents(TechSupport)) = 'no internet service' THEN 'No internet service' ELSE TechSupport END AS TechSupport,
    CASE WHEN lower(strip_accents(StreamingTV)) = 'yes' THEN 'Yes' WHEN lower(strip_accents(StreamingTV)) = 'no' THEN 'No' WHEN lower(strip_accents(StreamingTV)) = 'no internet service' THEN 'No internet service' ELSE StreamingTV END AS StreamingTV,
    CASE WHEN lower(strip_accents(StreamingMovies)) = 'yes' THEN 'Yes' WHEN lower(strip_accents(StreamingMovies)) = 'no' THEN 'No' WHEN lower(strip_accents(StreamingMovies)) = 'no internet service' THEN 'No internet service' ELSE StreamingMovies END AS StreamingMovies,
    CASE WHEN lower(strip_accents(Contract)) = 'month-to-month' THEN 'Month-to-month' WHEN lower(strip_accents(Contract)) = 'one year' THEN 'One year' WHEN lower(strip_accents(Contract)) = 'two year' THEN 'Two year' ELSE Contract END AS Contract,
    CASE WHEN lower(strip_accents(PaperlessBilling)) = 'yes' THEN 'Yes' WHEN lower(strip_accents(PaperlessBilling)) = 'no' THEN 'No' ELSE PaperlessBilling END AS PaperlessBilling,
    CASE WHEN lower(strip_accents(PaymentMethod)) = 'electronic check' THEN 'Electronic check' WHEN lower(strip_accents(PaymentMethod)) = 'mailed check' THEN 'Mailed check' WHEN lower(strip_accents(PaymentMethod)) = 'bank transfer (automatic)' THEN 'Bank transfer (automatic)' WHEN lower(strip_accents(PaymentMethod)) = 'credit card (automatic)' THEN 'Credit card (automatic)' ELSE PaymentMethod END AS PaymentMethod,
    CASE WHEN lower(strip_accents(Churn)) = 'yes' THEN 'Yes' WHEN lower(strip_accents(Churn)) = 'no' THEN 'No' ELSE Churn END AS Churn,
    CASE WHEN lower(strip_accents(Churn)) = 'yes' THEN 1 ELSE 0 END AS churned
  FROM subscribers
)
, c AS (
  SELECT 'OnlineSecurity' AS feature, COUNT(*) FILTER (WHERE OnlineSecurity = 'Yes') AS n1, COALESCE(SUM(churned) FILTER (WHERE OnlineSecurity = 'Yes'), 0) AS k1, COUNT(*) FILTER (WHERE OnlineSecurity IS DISTINCT FROM 'Yes') AS n0, COALESCE(SUM(churned) FILTER (WHERE OnlineSecurity IS DISTINCT FROM 'Yes'), 0) AS k0, COUNT(*) AS n, SUM(churned) AS k FROM s
  UNION ALL SELECT 'OnlineBackup' AS feature, COUNT(*) FILTER (WHERE OnlineBackup = 'Yes') AS n1, COALESCE(SUM(churned) FILTER (WHERE OnlineBackup = 'Yes'), 0) AS k1, COUNT(*) FILTER (WHERE OnlineBackup IS DISTINCT FROM 'Yes') AS n0, COALESCE(SUM(churned) FILTER (WHERE OnlineBackup IS DISTINCT FROM 'Yes'), 0) AS k0, COUNT(*) AS n, SUM(churned) AS k FROM s
  UNION ALL SELECT 'DeviceProtection' AS feature, COUNT(*) FILTER (WHERE DeviceProtection = 'Yes') AS n1, COALESCE(SUM(churned) FILTER (WHERE DeviceProtection = 'Yes'), 0) AS k1, COUNT(*) FILTER (WHERE DeviceProtection IS DISTINCT FROM 'Yes') AS n0, COALESCE(SUM(churned) FILTER (WHERE DeviceProtection IS DISTINCT FROM 'Yes'), 0) AS k0, COUNT(*) AS n, SUM(churned) AS k FROM s
  UNION ALL SELECT 'TechSupport' AS feature, COUNT(*) FILTER (WHERE TechSupport = 'Yes') AS n1, COALESCE(SUM(churned) FILTER (WHERE TechSupport = 'Yes'), 0) AS k1, COUNT(*) FILTER (WHERE TechSupport IS DISTINCT FROM 'Yes') AS n0, COALESCE(SUM(churned) FILTER (WHERE TechSupport IS DISTINCT FROM 'Yes'), 0) AS k0, COUNT(*) AS n, SUM(churned) AS k FROM s
  UNION ALL SELECT 'StreamingTV' AS feature, COUNT(*) FILTER (WHERE StreamingTV = 'Yes') AS n1, COALESCE(SUM(churned) FILTER (WHERE StreamingTV = 'Yes'), 0) AS k1, COUNT(*) FILTER (WHERE StreamingTV IS DISTINCT FROM 'Yes') AS n0, COALESCE(SUM(churned) FILTER (WHERE StreamingTV IS DISTINCT FROM 'Yes'), 0) AS k0, COUNT(*) AS n, SUM(churned) AS k FROM s
  UNION ALL SELECT 'StreamingMovies' AS feature, COUNT(*) FILTER (WHERE StreamingMovies = 'Yes') AS n1, COALESCE(SUM(churned) FILTER (WHERE StreamingMovies = 'Yes'), 0) AS k1, COUNT(*) FILTER (WHERE StreamingMovies IS DISTINCT FROM 'Yes') AS n0, COALESCE(SUM(churned) FILTER (WHERE StreamingMovies IS DISTINCT FROM 'Yes'), 0) AS k0, COUNT(*) AS n, SUM(churned) AS k FROM s
)
SELECT feature, n1 AS users_with, CAST(CAST((2 * 10000 * (k1) + (n1)) // (2 * NULLIF(n1, 0)) AS DECIMAL(38,0)) * 0.0001 AS DECIMAL(10,4)) AS churn_with, CAST(CAST((2 * 10000 * (k0) + (n0)) // (2 * NULLIF(n0, 0)) AS DECIMAL(38,0)) * 0.0001 AS DECIMAL(10,4)) AS churn_without,
  CAST(CAST(sign((CAST(k1 AS HUGEINT) * (n0) - CAST(k0 AS HUGEINT) * (n1))) * (((20000) * abs((CAST(k1 AS HUGEINT) * (n0) - CAST(k0 AS HUGEINT) * (n1))) + ((CAST(n1 AS HUGEINT) * (n0)))) // (2 * NULLIF((CAST(n1 AS HUGEINT) * (n0)), 0))) AS DECIMAL(38,0)) * 0.0001 AS DECIMAL(10,4)) AS uplift, CAST(CAST((2 * 10000 * (k) + (n)) // (2 * NULLIF(n, 0)) AS DECIMAL(38,0)) * 0.0001 AS DECIMAL(10,4)) AS churn_global
FROM c ORDER BY uplift DESC NULLS LAST, feature
