-- DuckDB statement of the current dashboard kpis report, used to check it.
WITH d AS (SELECT DISTINCT * FROM subscriber_changes WHERE op IN ('upsert', 'delete')),
last AS (SELECT * FROM d QUALIFY row_number() OVER (PARTITION BY customerID ORDER BY changed_at DESC, change_id DESC) = 1),
cur AS (
  SELECT customerID, gender, SeniorCitizen, Partner, Dependents, tenure, PhoneService, MultipleLines, InternetService, OnlineSecurity, OnlineBackup, DeviceProtection, TechSupport, StreamingTV, StreamingMovies, Contract, PaperlessBilling, PaymentMethod, MonthlyCharges, TotalCharges, Churn FROM subscribers s
  WHERE NOT EXISTS (SELECT 1 FROM last l WHERE l.customerID = s.customerID)
  UNION ALL
  SELECT customerID, gender, SeniorCitizen, Partner, Dependents, tenure, PhoneService, MultipleLines, InternetService, OnlineSecurity, OnlineBackup, DeviceProtection, TechSupport, StreamingTV, StreamingMovies, Contract, PaperlessBilling, PaymentMethod, MonthlyCharges, TotalCharges, Churn FROM last WHERE op = 'upsert'
),
s AS (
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
  FROM cur
)
SELECT CAST(CAST((20000 * (SUM(churned)) + (COUNT(*))) // (2 * NULLIF(COUNT(*), 0)) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(10,2)) AS churn_rate,
  CAST(SUM(MonthlyCharges) FILTER (WHERE churned = 1) AS DECIMAL(38,2)) AS lost_revenue,
  CAST(CAST(sign(sign(CAST((SUM(MonthlyCharges)) * 100 AS HUGEINT)) * CAST((SUM(MonthlyCharges) FILTER (WHERE churned = 1)) * 100 AS HUGEINT) * 100) * (((200) * abs(CAST((SUM(MonthlyCharges) FILTER (WHERE churned = 1)) * 100 AS HUGEINT) * 100) + (abs(CAST((SUM(MonthlyCharges)) * 100 AS HUGEINT)))) // (2 * NULLIF(abs(CAST((SUM(MonthlyCharges)) * 100 AS HUGEINT)), 0))) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(10,2)) AS lost_revenue_pct
FROM s
