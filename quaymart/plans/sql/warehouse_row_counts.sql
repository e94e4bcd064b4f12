-- The rows of each stored table.
WITH table_rows AS {{stored_table_rows}}
SELECT * FROM {{table_sizes}} ORDER BY table_name
