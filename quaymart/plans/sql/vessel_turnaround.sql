-- The mean and longest stay per vessel.
SELECT
    imo,
    vessel_name,
    count(DISTINCT call_key) AS calls,
    round(100 * sum(duration_in_hours) / count(duration_in_hours))::BIGINT / 100 AS avg_turnaround_hours,
    max(duration_in_hours)::DOUBLE AS max_turnaround_hours
FROM fact_port_operations JOIN dim_vessel USING (vessel_key)
GROUP BY ALL
