-- DuckDB statement of the monthly charges stats report, used to check it.
SELECT MAX(MonthlyCharges) AS max_charge, MIN(MonthlyCharges) AS min_charge,
  CAST(CAST(sign(CAST((SUM(MonthlyCharges)) * 100 AS HUGEINT)) * (((200) * abs(CAST((SUM(MonthlyCharges)) * 100 AS HUGEINT)) + (100 * COUNT(MonthlyCharges))) // (2 * NULLIF(100 * COUNT(MonthlyCharges), 0))) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(10,2)) AS avg_charge
FROM subscribers WHERE MonthlyCharges IS NOT NULL
