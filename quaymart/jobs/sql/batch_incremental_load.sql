-- What the sheet adds to each stored table.
WITH loadable AS (FROM {{screened_sheet_against_stored}} WHERE reasons IS NULL),
table_rows AS (FROM {{new_table_rows}} ANTI JOIN {{stored_table_rows}} USING (table_name, natural_key))
SELECT
    table_name,
    stored.row_count AS rows_before,
    added.row_count AS rows_added,
    rows_before AS rows_unchanged,
    rows_before + rows_added AS distinct_keys
FROM {{warehouse_row_counts}} AS stored JOIN {{table_sizes}} AS added USING (table_name)
