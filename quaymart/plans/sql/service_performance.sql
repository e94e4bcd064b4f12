-- Traffic, hours and delays per service, with one row for the facts that find none.
SELECT
    service_id,
    service_name,
    count(DISTINCT call_key) AS total_calls,
    count(DISTINCT vessel_key) AS unique_vessels,
    sum(containers_handled)::BIGINT AS total_containers,
    round(100 * sum(operation_time) / count(operation_time))::BIGINT / 100 AS avg_operation_hours,
    round(100 * sum(berth_prdvty) / count(berth_prdvty))::BIGINT / 100 AS avg_berth_productivity,
    count(*) FILTER (status = 'delayed') AS delayed_calls
FROM fact_port_operations LEFT JOIN dim_service USING (service_key)
GROUP BY ALL
ORDER BY total_containers DESC NULLS FIRST, service_id NULLS FIRST
