-- Work per equipment unit, with one row for the facts that find none.
SELECT
    eqp_id,
    eqp_type,
    eqp_type_custom,
    count(DISTINCT fact_port_operations.equipment_key) AS equipment_units,
    count(DISTINCT call_key) AS operations,
    round(100 * sum(operating_time_avg) / count(operating_time_avg))::BIGINT / 100 AS avg_operating_hours,
    sum(containers_handled)::BIGINT AS total_containers_handled
FROM fact_port_operations LEFT JOIN dim_equipment USING (equipment_key)
GROUP BY ALL
ORDER BY operations DESC, eqp_id NULLS FIRST
