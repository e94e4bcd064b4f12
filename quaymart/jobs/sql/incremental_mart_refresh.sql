-- The monthly trend over the stored facts and the loadable rows of the sheet together.
WITH facts (year, month, is_added, call_key, containers_handled, operation_time, status) AS (
    SELECT cal_year, cal_month, false, call_key, containers_handled, operation_time, status
    FROM fact_port_operations JOIN dim_date ON date_key = arrival_date_key
    UNION ALL
    SELECT year(arrived_at)::INT, month(arrived_at)::INT, true, call_key, containers_handled, operation_time, status
    FROM {{screened_sheet_against_stored}} WHERE reasons IS NULL AND arrived_at IS NOT NULL
)
SELECT
    year,
    month,
    count(DISTINCT call_key) AS calls,
    sum(containers_handled)::BIGINT AS containers,
    round(100 * sum(operation_time) / count(operation_time))::BIGINT / 100 AS avg_operation_hours,
    count(*) FILTER (status = 'delayed') AS delayed_calls,
    bool_or(is_added) AS refreshed
FROM facts
GROUP BY ALL
