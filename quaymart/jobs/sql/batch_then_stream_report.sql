-- The port dashboard over the loadable rows of the sheet and then of the feed.
WITH loadable AS (FROM {{screened_sheet}} WHERE reasons IS NULL),
streamed AS (
    WITH records AS {{message_records}},
    held_calls AS (SELECT DISTINCT ON (call_key) call_key, call_id FROM loadable ORDER BY place)
    FROM {{screened_records}} WHERE reasons IS NULL
)
SELECT
    port_name,
    count(*) AS fact_rows,
    count(DISTINCT call_key) AS total_calls,
    count(DISTINCT imo) AS unique_vessels,
    sum(containers_handled)::BIGINT AS total_containers,
    round(100 * sum(operation_time) / count(operation_time))::BIGINT / 100 AS avg_total_operation_hours,
    count(*) FILTER (status = 'delayed') AS delayed_calls,
    round(10000 * delayed_calls / nullif(total_calls, 0))::BIGINT / 100 AS delay_percentage
FROM (FROM loadable UNION ALL BY NAME FROM streamed)
GROUP BY port_name HAVING port_name IS NOT NULL
