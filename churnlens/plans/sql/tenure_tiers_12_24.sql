-- DuckDB statement of the tenure tiers 12 24 report, used to check it.
SELECT customerID, CAST(COALESCE((lower(strip_accents(Churn)) = 'yes'), false) AS INTEGER) AS is_churn, tenure, CASE WHEN tenure <= 12 THEN 'low_tenure' WHEN tenure <= 24 THEN 'medium_tenure' ELSE 'high_tenure' END AS tenure_tier FROM subscribers
