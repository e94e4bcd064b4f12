-- The calls whose facts give more than one value for a column that belongs to the call.
WITH spread AS (
    SELECT
        call_key,
        count(*) AS fact_rows,
        count(DISTINCT COLUMNS('^(vessel_key|port_key|berth_key|arrival_date_key|containers_handled|status)$'))
    FROM fact_port_operations GROUP BY call_key
)
SELECT call_key, fact_rows, string_agg(column_name, ',' ORDER BY column_name) AS differing_columns
FROM spread UNPIVOT (different FOR column_name IN (COLUMNS(* EXCLUDE (call_key, fact_rows))))
WHERE different > 1
GROUP BY call_key, fact_rows
