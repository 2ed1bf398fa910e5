-- DuckDB statement of the weekly churn alarm, used to check it.
WITH m AS (SELECT UNNEST(generate_series(TIMESTAMPTZ '2026-01-05 00:00:00+00', TIMESTAMPTZ '2026-06-29 00:00:00+00', INTERVAL 7 DAY)) AS t),
e AS (
  SELECT customerID, 0 AS src, TIMESTAMPTZ '2026-01-01 00:00:00+00' AS ts, 0 AS change_id, 'upsert' AS op, Contract, Churn FROM subscribers
  UNION ALL SELECT customerID, 1, changed_at, change_id, op, Contract, Churn FROM subscriber_changes WHERE op IN ('upsert', 'delete')
),
s AS (
  SELECT t, customerID, op, Contract, op = 'upsert' AND lower(strip_accents(Churn)) IS NOT DISTINCT FROM 'yes' AS gone
  FROM m JOIN e ON src = 0 OR ts <= t
  QUALIFY row_number() OVER (PARTITION BY t, customerID ORDER BY src DESC, ts DESC, change_id DESC) = 1
),
v AS (SELECT DISTINCT value FROM known_values WHERE column_name = 'Contract'),
w AS (
  SELECT a.t, COALESCE(v.value, a.Contract) AS Contract, COUNT(*) AS n, COUNT(*) FILTER (WHERE b.gone) AS c
  FROM s AS a LEFT JOIN s AS b ON b.customerID = a.customerID AND epoch_us(b.t) = epoch_us(a.t) + 7 * 86400000000
  LEFT JOIN v ON lower(strip_accents(v.value)) = lower(strip_accents(a.Contract))
  WHERE a.op = 'upsert' AND NOT a.gone AND a.t < TIMESTAMPTZ '2026-06-29 00:00:00+00' GROUP BY ALL
),
p AS (SELECT *, SUM(c) OVER x / SUM(n) OVER x AS p FROM w WINDOW x AS (PARTITION BY Contract ORDER BY t ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)),
z AS (SELECT *, CASE WHEN p > 0 AND p < 1 THEN (c - n * p) / sqrt(n * p * (1 - p)) - 0.5 ELSE 0 END AS step FROM p),
-- The largest sum of the last steps, or 0 for none of them, is the running excess.
q AS (SELECT *, SUM(step) OVER (PARTITION BY Contract ORDER BY t) AS total FROM z),
r AS (SELECT *, total - LEAST(0, MIN(total) OVER (PARTITION BY Contract ORDER BY t)) AS cusum FROM q)
SELECT CAST(t AT TIME ZONE 'UTC' AS DATE) AS week, Contract, n AS active, c AS cancelled, n * p AS expected, cusum, cusum > 5 AS alarm FROM r
