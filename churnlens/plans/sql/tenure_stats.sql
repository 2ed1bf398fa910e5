-- DuckDB statement of the tenure stats report, used to check it.
SELECT MAX(tenure) AS max_tenure, MIN(tenure) AS min_tenure,
  CAST(CAST(sign(CAST(SUM(tenure) AS HUGEINT)) * (((200) * abs(CAST(SUM(tenure) AS HUGEINT)) + (COUNT(tenure))) // (2 * NULLIF(COUNT(tenure), 0))) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(10,2)) AS avg_tenure
FROM subscribers WHERE tenure IS NOT NULL
