-- DuckDB statement of the top changed customers report, used to check it.
WITH d AS (SELECT DISTINCT * FROM subscriber_changes)
SELECT customerID, COUNT(*) AS changes, COUNT(*) FILTER (WHERE op = 'upsert') AS upserts,
  COUNT(*) FILTER (WHERE op = 'delete') AS deletes, MIN(changed_at) AS first_changed_at, MAX(changed_at) AS last_changed_at
FROM d GROUP BY customerID ORDER BY changes DESC, customerID LIMIT 10
