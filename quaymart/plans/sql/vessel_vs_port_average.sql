-- The 20 pairs of vessel and port that most exceed the port's rounded mean, worked out in hundredths.
WITH facts AS (
    SELECT
        *,
        (100 * operation_time)::BIGINT AS cents,
        round(sum(cents) OVER port / count(cents) OVER port)::BIGINT AS port_cents
    FROM fact_port_operations
    WINDOW port AS (PARTITION BY port_key)
)
SELECT
    vessel_name,
    imo,
    port_name,
    count(DISTINCT call_key) AS calls,
    round(sum(cents) / count(cents))::BIGINT / 100 AS vessel_avg_operation_time,
    min(port_cents) / 100 AS port_avg_operation_time,
    round(sum(cents - port_cents) / count(cents))::BIGINT / 100 AS difference
FROM facts JOIN dim_port USING (port_key) JOIN dim_vessel USING (vessel_key)
GROUP BY vessel_name, imo, port_name HAVING calls >= 3
ORDER BY difference DESC NULLS FIRST, imo, port_name LIMIT 20
