-- The 15 vessels with the most delayed facts per call, of those with five calls or more.
SELECT
    vessel_name,
    imo,
    count(DISTINCT call_key) AS total_calls,
    count(*) FILTER (status = 'delayed') AS delayed_calls,
    round(10000 * delayed_calls / nullif(total_calls, 0))::BIGINT / 100 AS delay_percentage,
    round(10000 * sum(delay_weight) / count(delay_weight))::BIGINT / 10000 AS avg_delay_weight
FROM fact_port_operations JOIN dim_vessel USING (vessel_key)
GROUP BY vessel_name, imo HAVING total_calls >= 5
ORDER BY delay_percentage DESC, imo LIMIT 15
