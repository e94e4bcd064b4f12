-- The most calls in each port at once, found by counting those present at every arrival.
WITH stays AS (
    SELECT port_name, call_key, min(arrived_at) AS arrives, max(departed_at) AS leaves
    FROM {{sheet_records}}
    WHERE port_name IS NOT NULL AND call_key IS NOT NULL AND arrived_at < departed_at
    GROUP BY ALL
),
arrivals AS (
    SELECT port_name, own.call_key, own.arrives, count(*) AS present
    FROM stays AS own JOIN stays AS other USING (port_name)
    WHERE other.arrives <= own.arrives AND own.arrives < other.leaves
    GROUP BY ALL
)
SELECT
    port_name,
    count(*) AS stays,
    max(present) AS peak_calls,
    first(arrives ORDER BY present DESC, arrives) AS first_peak_at
FROM arrivals
GROUP BY port_name
