-- DuckDB statement of the late arrivals report, used to check it.
SELECT DISTINCT change_id, customerID, changed_at, received_at,
  CAST(floor(epoch_us(received_at - changed_at) / 1000000) AS BIGINT) AS delay_seconds
FROM subscriber_changes WHERE received_at - changed_at > INTERVAL 1 HOUR
