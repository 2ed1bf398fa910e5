-- DuckDB statement of the monthly revenue movements report, used to check it.
WITH d AS (SELECT DISTINCT * FROM subscriber_changes WHERE op IN ('upsert', 'delete')),
m AS (SELECT unnest([DATE '2026-01-01', DATE '2026-02-01', DATE '2026-03-01', DATE '2026-04-01', DATE '2026-05-01', DATE '2026-06-01', DATE '2026-07-01']) AS day),
l AS (SELECT m.day, d.* FROM m JOIN d ON d.changed_at AT TIME ZONE 'UTC' <= m.day
  QUALIFY row_number() OVER (PARTITION BY m.day, d.customerID ORDER BY d.changed_at DESC, d.change_id DESC) = 1),
st AS (
  SELECT m.day, s.customerID, s.MonthlyCharges, s.Churn FROM m CROSS JOIN subscribers s
  WHERE NOT EXISTS (SELECT 1 FROM l WHERE l.day = m.day AND l.customerID = s.customerID)
  UNION ALL SELECT day, customerID, MonthlyCharges, Churn FROM l WHERE op = 'upsert'
),
a AS (SELECT day, customerID, COALESCE(MonthlyCharges, 0) AS charge, lower(strip_accents(Churn)) IS DISTINCT FROM 'yes' AS active FROM st),
p AS (SELECT CAST(COALESCE(o.day, n.day - INTERVAL 1 MONTH) AS DATE) AS month, o.customerID IS NOT NULL AS was_there,
  COALESCE(o.active, false) AS was, COALESCE(n.active, false) AS stays, o.charge AS opening, n.charge AS closing
  FROM a o FULL JOIN a n ON n.customerID = o.customerID AND n.day = o.day + INTERVAL 1 MONTH)
SELECT m.day AS month,
  CAST(COALESCE(SUM(opening) FILTER (was), 0) AS DECIMAL(38,2)) AS opening_revenue,
  CAST(COALESCE(SUM(closing) FILTER (stays AND NOT was_there), 0) AS DECIMAL(38,2)) AS new_revenue,
  CAST(COALESCE(SUM(closing) FILTER (stays AND was_there AND NOT was), 0) AS DECIMAL(38,2)) AS returned_revenue,
  CAST(COALESCE(SUM(closing - opening) FILTER (was AND stays AND closing > opening), 0) AS DECIMAL(38,2)) AS expansion,
  CAST(COALESCE(SUM(opening - closing) FILTER (was AND stays AND closing < opening), 0) AS DECIMAL(38,2)) AS contraction,
  CAST(COALESCE(SUM(opening) FILTER (was AND NOT stays), 0) AS DECIMAL(38,2)) AS lost_revenue,
  CAST(COALESCE(SUM(closing) FILTER (stays), 0) AS DECIMAL(38,2)) AS closing_revenue
FROM m LEFT JOIN p ON p.month = m.day WHERE m.day < DATE '2026-07-01' GROUP BY m.day
