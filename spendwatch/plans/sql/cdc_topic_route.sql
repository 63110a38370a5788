-- One row per distinct event with its topic named from the source table.
SELECT DISTINCT seq, db_name || '.' || schema_name || '.' || table_name AS topic, op, id FROM holder_changes
