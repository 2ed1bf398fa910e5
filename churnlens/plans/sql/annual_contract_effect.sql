-- DuckDB statement of the annual contract effect report, used to check it.
WITH v AS (SELECT DISTINCT column_name, value FROM known_values),
d AS (SELECT DISTINCT * FROM subscriber_changes WHERE op IN ('upsert', 'delete')),
r AS (
  SELECT customerID, TIMESTAMPTZ '2026-01-01 00:00:00+00' AS t, CAST(NULL AS BIGINT) AS change_id, 'upsert' AS op, Contract, PaymentMethod, InternetService, MonthlyCharges, tenure, Churn FROM subscribers
  UNION ALL SELECT customerID, changed_at, change_id, op, Contract, PaymentMethod, InternetService, MonthlyCharges, tenure, Churn FROM d
),
ev AS (
  SELECT customerID, t, change_id, op, COALESCE(c.value, Contract) AS contract, lower(strip_accents(Churn)) IS NOT DISTINCT FROM 'yes' AS gone,
    {'payment': COALESCE(p.value, PaymentMethod), 'internet': COALESCE(i.value, InternetService),
     'price': CASE WHEN MonthlyCharges <= 40 THEN 1 WHEN MonthlyCharges <= 80 THEN 2 ELSE 3 END,
     'tenure': CASE WHEN tenure <= 12 THEN 1 WHEN tenure <= 24 THEN 2 WHEN tenure <= 48 THEN 3 ELSE 4 END}::VARCHAR AS kind
  FROM r
  LEFT JOIN v AS c ON c.column_name = 'Contract' AND lower(strip_accents(c.value)) = lower(strip_accents(Contract))
  LEFT JOIN v AS p ON p.column_name = 'PaymentMethod' AND lower(strip_accents(p.value)) = lower(strip_accents(PaymentMethod))
  LEFT JOIN v AS i ON i.column_name = 'InternetService' AND lower(strip_accents(i.value)) = lower(strip_accents(InternetService))
),
seq AS (
  SELECT *, lag(op) OVER w AS prev_op, lag(contract) OVER w AS prev_contract, lag(gone) OVER w AS prev_gone, lag(kind) OVER w AS prev_kind,
    COUNT(*) FILTER (WHERE op = 'delete') OVER w AS part
  FROM ev WINDOW w AS (PARTITION BY customerID ORDER BY t, change_id NULLS FIRST)
),
e AS (
  SELECT * FROM seq
  WHERE op = 'upsert' AND prev_op = 'upsert' AND NOT gone AND NOT prev_gone AND t <= TIMESTAMPTZ '2026-04-02 00:00:00+00'
    AND prev_contract = 'Month-to-month' AND contract IN ('Month-to-month', 'One year', 'Two year')
  QUALIFY row_number() OVER (PARTITION BY customerID ORDER BY t, change_id) = 1
),
o AS (
  SELECT e.contract, e.prev_kind AS kind, EXISTS (
    SELECT 1 FROM seq AS s WHERE s.customerID = e.customerID AND s.part = e.part AND s.op = 'upsert' AND s.gone
      AND (s.t > e.t OR (s.t = e.t AND s.change_id > e.change_id)) AND s.t <= e.t + INTERVAL 2160 HOUR
  ) AS cancelled
  FROM e
),
s AS (SELECT kind, AVG(CAST(cancelled AS INT)) AS rate FROM o WHERE contract = 'Month-to-month' GROUP BY kind)
SELECT contract AS new_contract, COUNT(*) AS switchers, COUNT(rate) AS matched,
  AVG(CAST(cancelled AS INT)) FILTER (WHERE rate IS NOT NULL) AS cancel_rate, AVG(rate) AS stayer_rate,
  AVG(CAST(cancelled AS INT)) FILTER (WHERE rate IS NOT NULL) - AVG(rate) AS effect
FROM o LEFT JOIN s USING (kind) WHERE contract <> 'Month-to-month' GROUP BY contract
