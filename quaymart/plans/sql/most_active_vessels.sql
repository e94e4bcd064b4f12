-- The ten vessels with the most calls.
WITH vessels AS (
    SELECT
        vessel_name,
        imo,
        vessel_class,
        count(DISTINCT call_key) AS port_calls,
        sum(containers_handled)::BIGINT AS containers_handled,
        round(100 * sum(operation_time) / count(operation_time))::BIGINT / 100 AS avg_operation_hours
    FROM fact_port_operations JOIN dim_vessel USING (vessel_key)
    GROUP BY ALL
)
SELECT rank() OVER (ORDER BY port_calls DESC) AS rank, * FROM vessels
ORDER BY rank, imo LIMIT 10
