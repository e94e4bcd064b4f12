-- Traffic per port and quarter hour of arrival.
SELECT
    port_name,
    time_bucket(INTERVAL 15 MINUTES, arrived_at) AS window_start,
    count(*) AS messages,
    count(DISTINCT call_key) AS calls,
    sum(containers_handled)::BIGINT AS containers,
    count(*) FILTER (status = 'delayed') AS delayed_messages,
    round(100 * sum(operation_time) / count(operation_time))::BIGINT / 100 AS avg_operation_hours
FROM {{message_records}} WHERE port_name IS NOT NULL AND arrived_at IS NOT NULL
GROUP BY ALL
