-- DuckDB statement of the snapshot diff report, used to check it.
WITH d AS (SELECT DISTINCT * FROM subscriber_changes WHERE op IN ('upsert', 'delete')),
last AS (SELECT * FROM d QUALIFY row_number() OVER (PARTITION BY customerID ORDER BY changed_at DESC, change_id DESC) = 1),
cur AS (
  SELECT customerID, gender, SeniorCitizen, Partner, Dependents, tenure, PhoneService, MultipleLines, InternetService, OnlineSecurity, OnlineBackup, DeviceProtection, TechSupport, StreamingTV, StreamingMovies, Contract, PaperlessBilling, PaymentMethod, MonthlyCharges, TotalCharges, Churn FROM subscribers s
  WHERE NOT EXISTS (SELECT 1 FROM last l WHERE l.customerID = s.customerID)
  UNION ALL
  SELECT customerID, gender, SeniorCitizen, Partner, Dependents, tenure, PhoneService, MultipleLines, InternetService, OnlineSecurity, OnlineBackup, DeviceProtection, TechSupport, StreamingTV, StreamingMovies, Contract, PaperlessBilling, PaymentMethod, MonthlyCharges, TotalCharges, Churn FROM last WHERE op = 'upsert'
),
x AS (
  SELECT COALESCE(a.customerID, b.customerID) AS customerID,
    CASE WHEN a.customerID IS NULL THEN 'added' WHEN b.customerID IS NULL THEN 'removed' ELSE 'changed' END AS change_type,
    CAST(a.gender IS DISTINCT FROM b.gender AS INTEGER) + CAST(a.SeniorCitizen IS DISTINCT FROM b.SeniorCitizen AS INTEGER) + CAST(a.Partner IS DISTINCT FROM b.Partner AS INTEGER) + CAST(a.Dependents IS DISTINCT FROM b.Dependents AS INTEGER) + CAST(a.tenure IS DISTINCT FROM b.tenure AS INTEGER) + CAST(a.PhoneService IS DISTINCT FROM b.PhoneService AS INTEGER) + CAST(a.MultipleLines IS DISTINCT FROM b.MultipleLines AS INTEGER) + CAST(a.InternetService IS DISTINCT FROM b.InternetService AS INTEGER) + CAST(a.OnlineSecurity IS DISTINCT FROM b.OnlineSecurity AS INTEGER) + CAST(a.OnlineBackup IS DISTINCT FROM b.OnlineBackup AS INTEGER) + CAST(a.DeviceProtection IS DISTINCT FROM b.DeviceProtection AS INTEGER) + CAST(a.TechSupport IS DISTINCT FROM b.TechSupport AS INTEGER) + CAST(a.StreamingTV IS DISTINCT FROM b.StreamingTV AS INTEGER) + CAST(a.StreamingMovies IS DISTINCT FROM b.StreamingMovies AS INTEGER) + CAST(a.Contract IS DISTINCT FROM b.Contract AS INTEGER) + CAST(a.PaperlessBilling IS DISTINCT FROM b.PaperlessBilling AS INTEGER) + CAST(a.PaymentMethod IS DISTINCT FROM b.PaymentMethod AS INTEGER) + CAST(a.MonthlyCharges IS DISTINCT FROM b.MonthlyCharges AS INTEGER) + CAST(a.TotalCharges IS DISTINCT FROM b.TotalCharges AS INTEGER) + CAST(a.Churn IS DISTINCT FROM b.Churn AS INTEGER) AS n
  FROM subscribers a FULL OUTER JOIN cur b ON a.customerID = b.customerID
)
SELECT customerID, change_type, CAST(CASE WHEN change_type = 'changed' THEN n END AS INTEGER) AS changed_columns
FROM x WHERE change_type <> 'changed' OR n > 0
