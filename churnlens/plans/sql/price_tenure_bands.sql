-- DuckDB statement of the price tenure bands report, used to check it.
SELECT customerID, gender, SeniorCitizen, Partner, Dependents, tenure, PhoneService, MultipleLines, InternetService, OnlineSecurity, OnlineBackup, DeviceProtection, TechSupport, StreamingTV, StreamingMovies, Contract, PaperlessBilling, PaymentMethod, MonthlyCharges, TotalCharges, Churn, CAST(COALESCE((lower(strip_accents(Churn)) = 'yes'), false) AS INTEGER) AS is_churn, CASE WHEN MonthlyCharges < 30 THEN '<30' WHEN MonthlyCharges < 60 THEN '30–59' WHEN MonthlyCharges < 90 THEN '60–89' ELSE '90+' END AS price_band, CASE WHEN tenure <= 1 THEN '0–1' WHEN tenure <= 5 THEN '2–5' WHEN tenure <= 11 THEN '6–11' WHEN tenure <= 23 THEN '12–23' WHEN tenure <= 47 THEN '24–47' ELSE '48+' END AS tenure_band FROM subscribers
