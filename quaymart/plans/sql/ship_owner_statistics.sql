-- Fleet, traffic, hours and delay weight per named owner.
SELECT
    ship_owner_id,
    ship_owner_name,
    ship_owner_group,
    count(DISTINCT vessel_key) AS fleet_size,
    count(DISTINCT call_key) AS total_calls,
    sum(containers_handled)::BIGINT AS total_containers,
    round(100 * sum(operation_time) / count(operation_time))::BIGINT / 100 AS avg_operation_hours,
    round(10000 * sum(delay_weight) / count(delay_weight))::BIGINT / 10000 AS avg_delay_weight
FROM fact_port_operations JOIN dim_vessel USING (vessel_key) JOIN dim_ship_owner USING (ship_owner_key)
WHERE ship_owner_name IS NOT NULL
GROUP BY ALL
ORDER BY total_containers DESC NULLS FIRST, ship_owner_id
