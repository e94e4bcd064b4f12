-- Gate, damage, truck and crane figures per port.
SELECT
    port_name,
    sum(gate_moves)::BIGINT AS gate_moves,
    round(100000 * sum(damaged_containers) / nullif(sum(containers_handled), 0))::BIGINT / 100 AS damaged_per_1000,
    round(100 * sum(truck_processing_time) / count(truck_processing_time))::BIGINT / 100 AS avg_truck_time,
    sum(crane_operating_hours)::DOUBLE AS crane_hours,
    round(100 * sum(containers_handled) / nullif(sum(operating_cycles), 0))::BIGINT / 100 AS moves_per_cycle
FROM fact_port_operations JOIN dim_port USING (port_key)
GROUP BY port_name
