-- The mean, range and spread of the hours at each berth, worked out in hundredths.
SELECT
    berth_id,
    count(DISTINCT call_key) AS calls,
    round(sum(cents) / count(cents))::BIGINT / 100 AS avg_operation_hours,
    min(cents) / 100 AS min_operation_hours,
    max(cents) / 100 AS max_operation_hours,
    round(sqrt(
        (count(cents) * sum(cents * cents) - sum(cents) * sum(cents)) / nullif(count(cents) * (count(cents) - 1), 0)
    )) / 100 AS stddev_operation_hours
FROM (SELECT *, (100 * berth_operation_time)::HUGEINT AS cents FROM fact_port_operations)
JOIN dim_berth USING (berth_key)
GROUP BY berth_id
ORDER BY calls DESC, berth_id
