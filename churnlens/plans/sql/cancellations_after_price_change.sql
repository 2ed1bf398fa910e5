-- DuckDB statement of the report on cancellations after a price change, used to check it.
WITH e AS (
  SELECT customerID, TIMESTAMPTZ '2026-01-01 00:00:00+00' AS ts, -1 AS change_id, 'upsert' AS op, MonthlyCharges AS charge, Churn FROM subscribers
  UNION ALL SELECT DISTINCT customerID, changed_at, change_id, op, MonthlyCharges, Churn FROM subscriber_changes WHERE op IN ('upsert', 'delete')
),
s AS (
  SELECT *, op = 'upsert' AND lower(strip_accents(Churn)) IS NOT DISTINCT FROM 'yes' AS gone,
    COUNT(*) FILTER (WHERE op = 'delete') OVER (PARTITION BY customerID ORDER BY ts, change_id) AS seq FROM e
),
p AS (
  SELECT *, LAG(gone) OVER w AS prev_gone, LAG(charge) OVER w AS prev_charge FROM s WHERE op = 'upsert'
  WINDOW w AS (PARTITION BY customerID, seq ORDER BY ts, change_id)
),
u AS (
  SELECT customerID, ts, change_id, seq, CASE WHEN charge > prev_charge THEN 'rise' WHEN charge < prev_charge THEN 'fall' ELSE 'same' END AS direction
  FROM p WHERE NOT gone AND NOT prev_gone AND charge IS NOT NULL AND prev_charge IS NOT NULL AND ts <= TIMESTAMPTZ '2026-04-02 00:00:00+00'
),
c AS (
  SELECT direction, customerID, COUNT(*) AS n, bool_or(EXISTS (
    SELECT 1 FROM s WHERE s.customerID = u.customerID AND s.seq = u.seq AND s.gone AND (s.ts, s.change_id) > (u.ts, u.change_id)
      AND epoch_us(s.ts) - epoch_us(u.ts) <= 7776000000000)) AS gone
  FROM u GROUP BY direction, customerID
)
SELECT direction, CAST(SUM(n) AS BIGINT) AS bill_updates, COUNT(*) AS customers, COUNT(*) FILTER (WHERE gone) AS cancelled,
  CAST((200 * 100 * COUNT(*) FILTER (WHERE gone) + COUNT(*)) // (2 * COUNT(*)) * 0.01 AS DECIMAL(10,2)) AS cancel_rate
FROM c GROUP BY direction
