-- The warehouse in one row.
SELECT
    'Summary' AS report_type,
    count(DISTINCT call_key) AS total_calls,
    sum(containers_handled)::BIGINT AS total_containers,
    count(DISTINCT vessel_key) AS unique_vessels,
    count(DISTINCT port_key) AS ports,
    round(100 * sum(operation_time) / count(operation_time))::BIGINT / 100 AS avg_operation_hours
FROM fact_port_operations
