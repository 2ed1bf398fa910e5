-- DuckDB statement of the null audit report, used to check it.
SELECT COUNT(*) FILTER (WHERE MonthlyCharges IS NULL) AS Total_Null_MonthlyCharges,
  COUNT(*) FILTER (WHERE TotalCharges IS NULL) AS Total_Null_TotalCharges
FROM subscribers
