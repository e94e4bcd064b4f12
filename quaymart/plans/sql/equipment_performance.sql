-- Operating and net working hours per type of equipment.
SELECT
    eqp_type,
    count(DISTINCT equipment_key) AS equipment_units,
    sum(eqp_operating_time)::DOUBLE AS operating_hours,
    sum(eqp_networking_time)::DOUBLE AS networking_hours,
    round(100 * sum(eqp_operating_time) / count(eqp_operating_time))::BIGINT / 100 AS avg_operating_hours,
    round(1000000 * sum(eqp_networking_time) / nullif(100 * sum(eqp_operating_time), 0))::BIGINT / 100
        AS net_working_pct
FROM fact_port_operations JOIN dim_equipment USING (equipment_key)
GROUP BY eqp_type
