-- Five figures on delays.
WITH figures AS (
    SELECT
        count(DISTINCT call_key) AS "Total Operations",
        sum((status IS NOT DISTINCT FROM 'delayed')::INTEGER) AS "Delayed Operations",
        sum((status IS NOT DISTINCT FROM 'non delayed')::INTEGER) AS "Non-Delayed Operations",
        round(10000 * sum(delay_weight) / count(delay_weight))::BIGINT / 10000 AS "Avg Delay Weight",
        sum(containers_handled)::BIGINT AS "Total Containers"
    FROM fact_port_operations
)
SELECT * FROM (SELECT COLUMNS(*)::DOUBLE FROM figures) UNPIVOT INCLUDE NULLS (value FOR metric IN (COLUMNS(*)))
