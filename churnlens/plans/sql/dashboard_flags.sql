-- DuckDB statement of the dashboard flags report, used to check it.
SELECT customerID, gender, SeniorCitizen, Partner, Dependents, tenure, PhoneService, MultipleLines, InternetService, OnlineSecurity, OnlineBackup, DeviceProtection, TechSupport, StreamingTV, StreamingMovies, Contract, PaperlessBilling, PaymentMethod, MonthlyCharges, TotalCharges, Churn, CAST(COALESCE((lower(strip_accents(Churn)) = 'yes'), false) AS INTEGER) AS is_churn, CAST(COALESCE((lower(strip_accents(OnlineSecurity)) = 'yes'), false) AS INTEGER) AS is_onlinesecurity, CAST(COALESCE((lower(strip_accents(OnlineBackup)) = 'yes'), false) AS INTEGER) AS is_onlinebackup, CAST(COALESCE((lower(strip_accents(DeviceProtection)) = 'yes'), false) AS INTEGER) AS is_deviceprotection, CAST(COALESCE((lower(strip_accents(TechSupport)) = 'yes'), false) AS INTEGER) AS is_techsupport, CAST(COALESCE((lower(strip_accents(StreamingTV)) = 'yes'), false) AS INTEGER) AS is_streamingtv, CAST(COALESCE((lower(strip_accents(StreamingMovies)) = 'yes'), false) AS INTEGER) AS is_streamingmovies FROM subscribers
