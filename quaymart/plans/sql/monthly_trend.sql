-- Traffic, hours and delayed facts per month of arrival.
SELECT
    cal_year AS year,
    cal_month AS month,
    count(DISTINCT call_key) AS calls,
    sum(containers_handled)::BIGINT AS containers,
    round(100 * sum(operation_time) / count(operation_time))::BIGINT / 100 AS avg_operation_hours,
    count(*) FILTER (status = 'delayed') AS delayed_calls
FROM fact_port_operations JOIN dim_date ON date_key = arrival_date_key
GROUP BY ALL
ORDER BY cal_year DESC, cal_month DESC
