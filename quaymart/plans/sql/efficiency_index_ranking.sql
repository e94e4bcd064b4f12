-- The 20 pairs of vessel and port with the lowest index. Its three means are added as one exact fraction.
WITH pairs AS (
    SELECT
        vessel_name,
        imo,
        port_name,
        sum(10000 * operation_time)::HUGEINT AS worked,
        count(operation_time) AS a,
        sum(100000 * delay_weight)::HUGEINT AS delayed,
        count(delay_weight) AS b,
        sum(10000 * idle_time_before_ops)::HUGEINT AS idle,
        count(idle_time_before_ops) AS c,
        round((worked * b * c + delayed * a * c + idle * a * b) / (300 * a * b * c))::BIGINT / 100 AS efficiency_index
    FROM fact_port_operations JOIN dim_port USING (port_key) JOIN dim_vessel USING (vessel_key)
    WHERE operation_time > 0
    GROUP BY vessel_name, imo, port_name HAVING count(DISTINCT call_key) >= 3
)
SELECT rank() OVER (ORDER BY efficiency_index NULLS LAST) AS rank, vessel_name, imo, port_name, efficiency_index
FROM pairs
ORDER BY rank, imo, port_name LIMIT 20
