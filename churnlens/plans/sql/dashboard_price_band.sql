-- DuckDB statement of the dashboard price band report, used to check it.
SELECT customerID, gender, SeniorCitizen, Partner, Dependents, tenure, PhoneService, MultipleLines, InternetService, OnlineSecurity, OnlineBackup, DeviceProtection, TechSupport, StreamingTV, StreamingMovies, Contract, PaperlessBilling, PaymentMethod, MonthlyCharges, TotalCharges, Churn, CASE WHEN MonthlyCharges <= 40 THEN 'Low Price' WHEN MonthlyCharges <= 80 THEN 'Medium Price' ELSE 'High Price' END AS faixa_price FROM subscribers
