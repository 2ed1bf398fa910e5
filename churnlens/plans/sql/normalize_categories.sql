-- DuckDB statement of the normalize categories report, used to check it.
SELECT customerID,
  COALESCE((SELECT k.value FROM known_values k WHERE k.column_name = 'gender' AND lower(strip_accents(k.value)) = lower(strip_accents(s.gender))), s.gender) AS gender,
  SeniorCitizen,
  COALESCE((SELECT k.value FROM known_values k WHERE k.column_name = 'Partner' AND lower(strip_accents(k.value)) = lower(strip_accents(s.Partner))), s.Partner) AS Partner,
  COALESCE((SELECT k.value FROM known_values k WHERE k.column_name = 'Dependents' AND lower(strip_accents(k.value)) = lower(strip_accents(s.Dependents))), s.Dependents) AS Dependents,
  tenure,
  COALESCE((SELECT k.value FROM known_values k WHERE k.column_name = 'PhoneService' AND lower(strip_accents(k.value)) = lower(strip_accents(s.PhoneService))), s.PhoneService) AS PhoneService,
  COALESCE((SELECT k.value FROM known_values k WHERE k.column_name = 'MultipleLines' AND lower(strip_accents(k.value)) = lower(strip_accents(s.MultipleLines))), s.MultipleLines) AS MultipleLines,
  COALESCE((SELECT k.value FROM known_values k WHERE k.column_name = 'InternetService' AND lower(strip_accents(k.value)) = lower(strip_accents(s.InternetService))), s.InternetService) AS InternetService,
  COALESCE((SELECT k.value FROM known_values k WHERE k.column_name = 'OnlineSecurity' AND lower(strip_accents(k.value)) = lower(strip_accents(s.OnlineSecurity))), s.OnlineSecurity) AS OnlineSecurity,
  COALESCE((SELECT k.value FROM known_values k WHERE k.column_name = 'OnlineBackup' AND lower(strip_accents(k.value)) = lower(strip_accents(s.OnlineBackup))), s.OnlineBackup) AS OnlineBackup,
  COALESCE((SELECT k.value FROM known_values k WHERE k.column_name = 'DeviceProtection' AND lower(strip_accents(k.value)) = lower(strip_accents(s.DeviceProtection))), s.DeviceProtection) AS DeviceProtection,
  COALESCE((SELECT k.value FROM known_values k WHERE k.column_name = 'TechSupport' AND lower(strip_accents(k.value)) = lower(strip_accents(s.TechSupport))), s.TechSupport) AS TechSupport,
  COALESCE((SELECT k.value FROM known_values k WHERE k.column_name = 'StreamingTV' AND lower(strip_accents(k.value)) = lower(strip_accents(s.StreamingTV))), s.StreamingTV) AS StreamingTV,
  COALESCE((SELECT k.value FROM known_values k WHERE k.column_name = 'StreamingMovies' AND lower(strip_accents(k.value)) = lower(strip_accents(s.StreamingMovies))), s.StreamingMovies) AS StreamingMovies,
  COALESCE((SELECT k.value FROM known_values k WHERE k.column_name = 'Contract' AND lower(strip_accents(k.value)) = lower(strip_accents(s.Contract))), s.Contract) AS Contract,
  COALESCE((SELECT k.value FROM known_values k WHERE k.column_name = 'PaperlessBilling' AND lower(strip_accents(k.value)) = lower(strip_accents(s.PaperlessBilling))), s.PaperlessBilling) AS PaperlessBilling,
  COALESCE((SELECT k.value FROM known_values k WHERE k.column_name = 'PaymentMethod' AND lower(strip_accents(k.value)) = lower(strip_accents(s.PaymentMethod))), s.PaymentMethod) AS PaymentMethod,
  MonthlyCharges,
  TotalCharges,
  COALESCE((SELECT k.value FROM known_values k WHERE k.column_name = 'Churn' AND lower(strip_accents(k.value)) = lower(strip_accents(s.Churn))), s.Churn) AS Churn
FROM subscribers s
