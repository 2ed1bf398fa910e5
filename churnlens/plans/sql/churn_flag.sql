-- DuckDB statement of the churn flag report, used to check it.
SELECT customerID, gender, SeniorCitizen, Partner, Dependents, tenure, PhoneService, MultipleLines, InternetService, OnlineSecurity, OnlineBackup, DeviceProtection, TechSupport, StreamingTV, StreamingMovies, Contract, PaperlessBilling, PaymentMethod, MonthlyCharges, TotalCharges, Churn, CAST(COALESCE((lower(strip_accents(Churn)) = 'yes'), false) AS INTEGER) AS is_churn FROM subscribers
