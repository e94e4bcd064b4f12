-- The 20 days with the most arrivals.
SELECT
    full_date,
    count(DISTINCT call_key) AS calls,
    sum(containers_handled)::BIGINT AS containers,
    round(100 * sum(operation_time) / count(operation_time))::BIGINT / 100 AS avg_operation_hours
FROM fact_port_operations JOIN dim_date ON date_key = arrival_date_key
GROUP BY ALL
ORDER BY calls DESC, full_date LIMIT 20
