-- DuckDB statement of the addon flags report, used to check it.
SELECT customerID, CAST(COALESCE((lower(strip_accents(Churn)) = 'yes'), false) AS INTEGER) AS is_churn, InternetService, CAST(COALESCE((lower(strip_accents(OnlineSecurity)) = 'yes'), false) AS INTEGER) AS f_Security, CAST(COALESCE((lower(strip_accents(OnlineBackup)) = 'yes'), false) AS INTEGER) AS f_Backup, CAST(COALESCE((lower(strip_accents(DeviceProtection)) = 'yes'), false) AS INTEGER) AS f_Protection, CAST(COALESCE((lower(strip_accents(TechSupport)) = 'yes'), false) AS INTEGER) AS f_Support, CAST(COALESCE((lower(strip_accents(StreamingTV)) = 'yes'), false) AS INTEGER) AS f_TV, CAST(COALESCE((lower(strip_accents(StreamingMovies)) = 'yes'), false) AS INTEGER) AS f_Movies FROM subscribers
