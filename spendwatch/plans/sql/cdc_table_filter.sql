-- Events of tables whose whole qualified name is FINDB.CORE.HOLDERS, rows as they are.
SELECT * FROM holder_changes WHERE db_name || '.' || schema_name || '.' || table_name = 'FINDB.CORE.HOLDERS'
