-- Traffic, productivity and hours per vessel.
SELECT
    vessel_name,
    imo,
    ship_owner_name,
    count(DISTINCT call_key) AS calls_count,
    sum(containers_handled)::BIGINT AS total_containers,
    round(100 * sum(vessel_gross_prdvty) / count(vessel_gross_prdvty))::BIGINT / 100 AS avg_gross_productivity,
    round(100 * sum(vessel_net_prdvty) / count(vessel_net_prdvty))::BIGINT / 100 AS avg_net_productivity,
    round(100 * sum(operation_time) / count(operation_time))::BIGINT / 100 AS avg_operation_hours,
    round(100 * sum(berth_operation_time) / count(berth_operation_time))::BIGINT / 100 AS avg_berth_hours
FROM fact_port_operations JOIN dim_vessel USING (vessel_key) LEFT JOIN dim_ship_owner USING (ship_owner_key)
GROUP BY ALL
ORDER BY total_containers DESC NULLS FIRST, imo
