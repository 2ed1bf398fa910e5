-- DuckDB statement of the duplicate deliveries report, used to check it.
SELECT change_id, any_value(customerID) AS customerID, COUNT(*) AS copies
FROM subscriber_changes GROUP BY change_id HAVING COUNT(*) >= 2
