-- How full each port's yard runs.
WITH facts AS (
    SELECT *, if(yard_capacity > 0, 100 * current_container_inventory::DOUBLE / yard_capacity, NULL) AS fill
    FROM fact_port_operations
)
SELECT
    port_name,
    count(fill) AS readings,
    avg(fill) AS avg_yard_fill_pct,
    max(fill) AS max_yard_fill_pct,
    count(fill) FILTER (current_container_inventory > yard_capacity) AS over_capacity_readings
FROM facts JOIN dim_port USING (port_key)
GROUP BY port_name
