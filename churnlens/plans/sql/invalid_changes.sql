-- DuckDB statement of the invalid changes report, used to check it.
WITH d AS (SELECT DISTINCT * FROM subscriber_changes),
r AS (
  SELECT change_id, customerID, op,
    CASE WHEN op IS DISTINCT FROM 'upsert' AND op IS DISTINCT FROM 'delete' THEN 'bad_op'
      WHEN op = 'upsert' AND (gender IS NULL OR Partner IS NULL OR Dependents IS NULL OR PhoneService IS NULL OR MultipleLines IS NULL OR InternetService IS NULL OR OnlineSecurity IS NULL OR OnlineBackup IS NULL OR DeviceProtection IS NULL OR TechSupport IS NULL OR StreamingTV IS NULL OR StreamingMovies IS NULL OR Contract IS NULL OR PaperlessBilling IS NULL OR PaymentMethod IS NULL OR MonthlyCharges IS NULL OR Churn IS NULL) THEN 'missing_value'
      WHEN op = 'upsert' AND MonthlyCharges < 0 THEN 'negative_charge'
      WHEN op = 'delete' AND NOT EXISTS (SELECT 1 FROM subscribers s WHERE s.customerID = d.customerID)
        AND NOT EXISTS (SELECT 1 FROM d u WHERE u.op = 'upsert' AND u.customerID = d.customerID
          AND (u.changed_at < d.changed_at OR (u.changed_at = d.changed_at AND u.change_id <= d.change_id))) THEN 'unknown_customer'
    END AS reason
  FROM d
)
SELECT * FROM r WHERE reason IS NOT NULL
