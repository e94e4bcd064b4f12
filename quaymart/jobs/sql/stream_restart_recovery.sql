-- The tables and dead letters of an undisturbed stream into an empty warehouse.
WITH records AS {{message_records}},
held_calls AS (FROM dim_call WHERE false),
screened AS {{screened_records}},
loadable AS (FROM screened WHERE reasons IS NULL),
table_rows AS {{new_table_rows}}
SELECT
    *,
    row_count AS distinct_keys,
    if(table_name = 'fact_port_operations', (SELECT sum(containers_handled)::BIGINT FROM loadable), NULL) AS containers
FROM {{table_sizes}}
UNION ALL SELECT 'dead_letters', count(reasons), count(reasons), NULL FROM screened
