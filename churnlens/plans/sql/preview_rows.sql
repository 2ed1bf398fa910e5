-- DuckDB statement of the preview rows report, used to check it.
SELECT * FROM subscribers ORDER BY customerID LIMIT 10
