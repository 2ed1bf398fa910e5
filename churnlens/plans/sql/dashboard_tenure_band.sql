-- DuckDB statement of the dashboard tenure band report, used to check it.
SELECT customerID, gender, SeniorCitizen, Partner, Dependents, tenure, PhoneService, MultipleLines, InternetService, OnlineSecurity, OnlineBackup, DeviceProtection, TechSupport, StreamingTV, StreamingMovies, Contract, PaperlessBilling, PaymentMethod, MonthlyCharges, TotalCharges, Churn, CASE WHEN tenure <= 12 THEN 'Até 12 meses' WHEN tenure <= 24 THEN '13 a 24 meses' WHEN tenure <= 48 THEN '25 a 48 meses' ELSE 'Acima de 48 meses' END AS faixa_tenure FROM subscribers
