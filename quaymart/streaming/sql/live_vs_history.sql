-- The messages that report more than twice their port's stored mean operation time.
WITH ports AS (
    SELECT port_name, round(100 * sum(operation_time) / count(operation_time))::BIGINT * 0.01 AS usual
    FROM fact_port_operations JOIN dim_port USING (port_key) GROUP BY port_name
)
SELECT
    place AS msg_offset,
    call_key,
    imo,
    port_name,
    operation_time,
    usual::DOUBLE AS port_avg_operation_time,
    (operation_time - usual)::DOUBLE AS difference
FROM {{message_records}} JOIN ports USING (port_name)
WHERE usual > 0 AND operation_time > 2 * usual
