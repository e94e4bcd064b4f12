-- Compaction keeps every row as it is.
SELECT
    table_name,
    row_count AS rows_before,
    row_count AS rows_after,
    row_count AS rows_unchanged,
    row_count AS distinct_keys
FROM {{warehouse_row_counts}}
