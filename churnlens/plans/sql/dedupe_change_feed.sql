-- DuckDB statement of the dedupe change feed report, used to check it.
SELECT DISTINCT * FROM subscriber_changes
