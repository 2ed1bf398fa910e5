-- DuckDB statement of the monthly churn trend report, used to check it.
WITH d AS (SELECT DISTINCT * FROM subscriber_changes WHERE op IN ('upsert', 'delete')),
m AS (SELECT unnest([TIMESTAMPTZ '2026-02-01 00:00:00+00', TIMESTAMPTZ '2026-03-01 00:00:00+00', TIMESTAMPTZ '2026-04-01 00:00:00+00', TIMESTAMPTZ '2026-05-01 00:00:00+00', TIMESTAMPTZ '2026-06-01 00:00:00+00', TIMESTAMPTZ '2026-07-01 00:00:00+00']) AS T),
l AS (SELECT m.T, d.customerID, d.op, d.Churn FROM m JOIN d ON d.changed_at <= m.T
  QUALIFY row_number() OVER (PARTITION BY m.T, d.customerID ORDER BY d.changed_at DESC, d.change_id DESC) = 1),
st AS (
  SELECT m.T, s.Churn FROM m CROSS JOIN subscribers s
  WHERE NOT EXISTS (SELECT 1 FROM l WHERE l.T = m.T AND l.customerID = s.customerID)
  UNION ALL SELECT T, Churn FROM l WHERE op = 'upsert'
),
a AS (SELECT T, COUNT(*) AS n, SUM(CAST(COALESCE((lower(strip_accents(Churn)) = 'yes'), false) AS INTEGER)) AS k FROM st GROUP BY T)
SELECT CAST(m.T AT TIME ZONE 'UTC' AS DATE) - 1 AS month_end, COALESCE(a.n, 0) AS customers, COALESCE(a.k, 0) AS churned, CAST(CAST((20000 * (a.k) + (a.n)) // (2 * NULLIF(a.n, 0)) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(10,2)) AS churn_rate
FROM m LEFT JOIN a ON a.T = m.T ORDER BY 1
