-- Three starts of the batch job: on no warehouse, on the one it left, and on the stored one.
WITH fresh AS {{batch_full_reload}},
sizes (run_no, table_name, rows_before, rows_if_loaded) AS (
    SELECT 1, table_name, 0, rows_after FROM fresh
    UNION ALL SELECT 2, table_name, rows_after, rows_after FROM fresh
    UNION ALL SELECT 3, table_name, rows_before, distinct_keys FROM {{batch_incremental_load}}
),
runs AS (
    SELECT
        run_no,
        table_name = 'fact_port_operations' AS is_fact,
        max(rows_before) FILTER (table_name = 'fact_port_operations') OVER (PARTITION BY run_no) AS facts_before,
        if(facts_before > 0, rows_before, rows_if_loaded) AS rows_after
    FROM sizes
)
SELECT
    run_no,
    if(facts_before > 0, 'skipped', 'loaded') AS outcome,
    facts_before,
    sum(rows_after) FILTER (is_fact)::BIGINT AS facts_after,
    sum(rows_after) FILTER (NOT is_fact)::BIGINT AS members_after
FROM runs
GROUP BY run_no, facts_before
