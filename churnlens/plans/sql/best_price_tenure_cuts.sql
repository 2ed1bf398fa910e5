-- DuckDB statement of the best price and tenure cuts, used to check them: all pairs of cuts are tried.
WITH r AS (
  SELECT 'MonthlyCharges' AS column_name, CAST(MonthlyCharges AS DECIMAL(12,2)) AS v, lower(strip_accents(Churn)) = 'yes' AS gone FROM subscribers
  UNION ALL SELECT 'tenure', CAST(tenure AS DECIMAL(12,2)), lower(strip_accents(Churn)) = 'yes' FROM subscribers
),
g AS (SELECT column_name, v, COUNT(*) AS n, COUNT(*) FILTER (WHERE gone) AS k FROM r WHERE v IS NOT NULL GROUP BY ALL),
c AS (
  SELECT column_name, v, SUM(n) OVER w AS n, SUM(k) OVER w AS k, SUM(n) OVER a AS all_n, SUM(k) OVER a AS all_k, MAX(v) OVER a AS top
  FROM g WINDOW w AS (PARTITION BY column_name ORDER BY v), a AS (PARTITION BY column_name)
),
b AS (
  SELECT x.column_name, x.v AS v1, x.n AS n1, x.k AS k1, y.v AS v2, y.n AS n2, y.k AS k2, x.top, x.all_n, x.all_k
  FROM c AS x JOIN c AS y ON x.column_name = y.column_name AND x.v < y.v AND y.v < y.top
  QUALIFY row_number() OVER (PARTITION BY x.column_name ORDER BY round(CAST(x.k AS DOUBLE) ** 2 / x.n
    + CAST(y.k - x.k AS DOUBLE) ** 2 / (y.n - x.n) + CAST(x.all_k - y.k AS DOUBLE) ** 2 / (x.all_n - y.n), 7) DESC, x.v, y.v) = 1
),
t AS (
  SELECT column_name, 'low' AS tier, v1 AS up_to, n1 AS n, k1 AS k FROM b
  UNION ALL SELECT column_name, 'medium', v2, n2 - n1, k2 - k1 FROM b
  UNION ALL SELECT column_name, 'high', top, all_n - n2, all_k - k2 FROM b
)
SELECT column_name, tier, up_to, CAST(n AS BIGINT) AS customers, CAST(k AS BIGINT) AS churned,
  CAST((20000 * k + n) // (2 * n) * 0.01 AS DECIMAL(10,2)) AS churn_rate FROM t
