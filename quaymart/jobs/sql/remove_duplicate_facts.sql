-- The facts that equal one with a lower key in all other columns.
WITH copies AS (
    SELECT * EXCLUDE (fact_key), list(fact_key ORDER BY fact_key) AS fact_keys FROM fact_port_operations GROUP BY ALL
)
SELECT unnest(fact_keys[2:]) AS fact_key, fact_keys[1] AS kept_fact_key, call_key FROM copies
