-- DuckDB statement of the demographic flags report, used to check it.
SELECT customerID, CAST(COALESCE((lower(strip_accents(Churn)) = 'yes'), false) AS INTEGER) AS is_churn, SeniorCitizen, CAST(COALESCE((lower(strip_accents(Partner)) = 'yes'), false) AS INTEGER) AS is_partner, CAST(COALESCE((lower(strip_accents(Dependents)) = 'yes'), false) AS INTEGER) AS is_dependents FROM subscribers
