-- DuckDB statement of the weekly feed health report, used to check it.
SELECT CAST(date_trunc('week', received_at AT TIME ZONE 'UTC') AS DATE) AS week_start,
  COUNT(*) AS deliveries,
  COUNT(DISTINCT change_id) AS changes,
  COUNT(*) - COUNT(DISTINCT change_id) AS repeats,
  COUNT(*) FILTER (WHERE epoch_us(received_at) - epoch_us(changed_at) > 3600000000) AS late_deliveries,
  MAX(CAST(floor((epoch_us(received_at) - epoch_us(changed_at)) / 1000000) AS BIGINT)) AS max_delay_seconds
FROM subscriber_changes
GROUP BY 1
