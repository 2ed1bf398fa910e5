-- DuckDB statement of the contract migrations report, used to check it.
WITH d AS (SELECT DISTINCT * FROM subscriber_changes WHERE op IN ('upsert', 'delete')),
ev AS (
  SELECT customerID, TIMESTAMPTZ '2026-01-01 00:00:00+00' AS t, CAST(NULL AS BIGINT) AS change_id, 'upsert' AS op, Churn, MonthlyCharges, CASE WHEN lower(strip_accents(Contract)) = 'month-to-month' THEN 'Month-to-month' WHEN lower(strip_accents(Contract)) = 'one year' THEN 'One year' WHEN lower(strip_accents(Contract)) = 'two year' THEN 'Two year' ELSE Contract END AS contract FROM subscribers
  UNION ALL SELECT customerID, changed_at, change_id, op, Churn, MonthlyCharges, CASE WHEN lower(strip_accents(Contract)) = 'month-to-month' THEN 'Month-to-month' WHEN lower(strip_accents(Contract)) = 'one year' THEN 'One year' WHEN lower(strip_accents(Contract)) = 'two year' THEN 'Two year' ELSE Contract END FROM d
),
seq AS (SELECT *, lag(op) OVER w AS prev_op, lag(Churn) OVER w AS prev_churn, lag(contract) OVER w AS prev_contract
  FROM ev WINDOW w AS (PARTITION BY customerID ORDER BY t, change_id NULLS FIRST))
SELECT prev_contract AS from_contract, contract AS to_contract, COUNT(*) AS transitions, COUNT(DISTINCT customerID) AS customers
FROM seq WHERE op = 'upsert' AND prev_op = 'upsert' AND prev_contract IS DISTINCT FROM contract
GROUP BY 1, 2
