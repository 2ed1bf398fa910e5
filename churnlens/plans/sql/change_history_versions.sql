-- DuckDB statement of the change history versions report, used to check it.
WITH d AS (SELECT DISTINCT * FROM subscriber_changes WHERE op IN ('upsert', 'delete')),
ev AS (
  SELECT customerID, CAST(NULL AS BIGINT) AS change_id, 'upsert' AS op, TIMESTAMPTZ '2026-01-01 00:00:00+00' AS valid_from, Contract, MonthlyCharges, Churn FROM subscribers
  UNION ALL SELECT customerID, change_id, op, changed_at, Contract, MonthlyCharges, Churn FROM d
),
w AS (SELECT *, lead(valid_from) OVER (PARTITION BY customerID ORDER BY valid_from, change_id NULLS FIRST) AS valid_to FROM ev)
SELECT customerID, change_id, valid_from, valid_to, valid_to IS NULL AS is_current, Contract, MonthlyCharges, Churn
FROM w WHERE op = 'upsert'
