-- Non-null notes of the customer table's distinct events, one side-topic record each.
SELECT DISTINCT db_name || '.' || schema_name || '.' || table_name || '.NOTES' AS topic, seq, id,
       'NOTES' AS column_name, notes AS value
FROM holder_changes
WHERE db_name || '.' || schema_name || '.' || table_name = 'FINDB.CORE.HOLDERS' AND notes IS NOT NULL
