-- Exact numerics of each distinct event narrowed: DECIMAL(2,0) to TINYINT, DECIMAL(12,2) to DOUBLE.
SELECT DISTINCT seq, CAST(tier AS TINYINT) AS tier, CAST(credit_limit AS DOUBLE) AS credit_limit FROM holder_changes
