-- DuckDB statement of the price tiers report, used to check it.
SELECT customerID, CAST(COALESCE((lower(strip_accents(Churn)) = 'yes'), false) AS INTEGER) AS is_churn, MonthlyCharges, CASE WHEN MonthlyCharges <= 40 THEN 'low_price' WHEN MonthlyCharges <= 80 THEN 'medium_price' ELSE 'high_price' END AS price_tier FROM subscribers
