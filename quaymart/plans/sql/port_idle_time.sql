-- Idle and waiting hours per port.
SELECT
    port_name,
    round(100 * sum(idle_time_before_ops) / count(idle_time_before_ops))::BIGINT / 100 AS avg_idle_before,
    round(100 * sum(idle_time_after_ops) / count(idle_time_after_ops))::BIGINT / 100 AS avg_idle_after,
    round(100 * sum(anchorage_time_in_hours) / count(anchorage_time_in_hours))::BIGINT / 100 AS avg_anchorage_hours,
    count(DISTINCT call_key) AS calls
FROM fact_port_operations JOIN dim_port USING (port_key)
GROUP BY port_name
ORDER BY avg_idle_before DESC NULLS FIRST, port_name
