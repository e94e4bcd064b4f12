-- Traffic, hours and delays per port.
SELECT
    port_name,
    count(DISTINCT call_key) AS total_calls,
    count(DISTINCT vessel_key) AS unique_vessels,
    sum(containers_handled)::BIGINT AS total_containers,
    round(100 * sum(berth_operation_time) / count(berth_operation_time))::BIGINT / 100 AS avg_berth_operation_hours,
    round(100 * sum(operation_time) / count(operation_time))::BIGINT / 100 AS avg_total_operation_hours,
    count(*) FILTER (status = 'delayed') AS delayed_calls,
    round(10000 * delayed_calls / nullif(total_calls, 0))::BIGINT / 100 AS delay_percentage
FROM fact_port_operations JOIN dim_port USING (port_key)
GROUP BY port_name
ORDER BY total_containers DESC NULLS FIRST, port_name
