-- The rows of each table before and after the sheet replaces the stored warehouse.
WITH loadable AS (FROM {{screened_sheet}} WHERE reasons IS NULL), table_rows AS {{new_table_rows}}
SELECT table_name, stored.row_count AS rows_before, fresh.row_count AS rows_after
FROM {{warehouse_row_counts}} AS stored JOIN {{table_sizes}} AS fresh USING (table_name)
