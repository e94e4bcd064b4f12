-- The nulls in the watched columns of the facts.
SELECT * FROM (
    SELECT count(*) - count(COLUMNS('^(call_key|vessel_key|berth_key|containers_handled)$')) FROM fact_port_operations
)
UNPIVOT (null_count FOR column_name IN (COLUMNS(*)))
ORDER BY null_count DESC, column_name
