-- DuckDB statement of the above-average segments report, used to check it.
WITH r AS (SELECT row_number() OVER () AS id, lower(strip_accents(Churn)) IS NOT DISTINCT FROM 'yes' AS churned, * FROM subscribers),
u AS (
  UNPIVOT (SELECT id, churned, gender, CAST(SeniorCitizen AS VARCHAR) AS SeniorCitizen, Partner, Dependents, PhoneService, MultipleLines,
    InternetService, OnlineSecurity, OnlineBackup, DeviceProtection, TechSupport, StreamingTV, StreamingMovies, Contract,
    PaperlessBilling, PaymentMethod FROM r)
  ON COLUMNS(* EXCLUDE (id, churned)) INTO NAME col VALUE val
),
v AS (SELECT DISTINCT column_name, value FROM known_values),
t AS (
  SELECT id, churned, list_position(['gender', 'SeniorCitizen', 'Partner', 'Dependents', 'PhoneService', 'MultipleLines', 'InternetService',
    'OnlineSecurity', 'OnlineBackup', 'DeviceProtection', 'TechSupport', 'StreamingTV', 'StreamingMovies', 'Contract', 'PaperlessBilling',
    'PaymentMethod'], col) AS pos, col || '=' || COALESCE(value, val) AS trait
  FROM u LEFT JOIN v ON column_name = col AND lower(strip_accents(value)) = lower(strip_accents(val))
),
s AS (
  SELECT [trait] AS traits, COUNT(*) AS n, COUNT(*) FILTER (WHERE churned) AS k FROM t GROUP BY ALL
  UNION ALL SELECT [a.trait, b.trait], COUNT(*), COUNT(*) FILTER (WHERE a.churned)
    FROM t AS a JOIN t AS b ON a.id = b.id AND a.pos < b.pos GROUP BY ALL
  UNION ALL SELECT [a.trait, b.trait, c.trait], COUNT(*), COUNT(*) FILTER (WHERE a.churned)
    FROM t AS a JOIN t AS b ON a.id = b.id AND a.pos < b.pos JOIN t AS c ON b.id = c.id AND b.pos < c.pos GROUP BY ALL
),
g AS (SELECT COUNT(*) AS gn, COUNT(*) FILTER (WHERE churned) AS gk FROM r),
p AS (SELECT traits, n, k, UNNEST(traits) AS gone FROM s WHERE len(traits) > 1 AND n >= 15),
bad AS (
  SELECT DISTINCT p.traits FROM p JOIN s ON s.traits = list_filter(p.traits, lambda x: x <> gone)
  WHERE p.k * s.n <= s.k * p.n
)
SELECT array_to_string(traits, ' + ') AS segment, n AS total_customers, k AS churned_customers,
  CAST((2 * 10000 * k + n) // (2 * n) * 0.0001 AS DECIMAL(10,4)) AS churn_rate,
  CAST((2 * 10000 * gk + gn) // (2 * gn) * 0.0001 AS DECIMAL(10,4)) AS global_churn_rate,
  CAST((200 * (k * gn - n * gk) + gn) // (2 * gn) * 0.01 AS DECIMAL(20,2)) AS excess_churned
FROM s, g WHERE n >= 15 AND k * gn > gk * n AND traits NOT IN (SELECT traits FROM bad)
