-- Required input columns that are missing or mistyped (none for these tables).
SELECT NULL::VARCHAR AS table_name, NULL::VARCHAR AS column_name, NULL::VARCHAR AS problem WHERE false
