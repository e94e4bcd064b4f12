-- Occupied time per berth and month: the time between two events while a stay is open.
WITH stays AS (
    SELECT
        *,
        unnest(generate_series(date_trunc('month', arrived_at)::TIMESTAMP, departed_at, INTERVAL 1 MONTH)) AS opens
    FROM {{sheet_records}}
    WHERE port_name IS NOT NULL AND berth_id IS NOT NULL AND arrived_at < departed_at
),
moments AS (
    SELECT port_name, berth_id, opens, greatest(arrived_at, opens) AS moment, 1 AS change FROM stays
    UNION ALL SELECT port_name, berth_id, opens, least(departed_at, opens + INTERVAL 1 MONTH), -1 FROM stays
),
spans AS (
    SELECT *, date_diff('microsecond', moment, lead(moment) OVER berth_month) AS micros
    FROM moments
    WINDOW berth_month AS (PARTITION BY port_name, berth_id, opens ORDER BY moment)
    QUALIFY sum(change) OVER berth_month > 0
)
SELECT
    port_name,
    berth_id,
    opens::DATE AS month_start,
    sum(micros) / 3600000000 AS occupied_hours,
    100 * occupied_hours / (24 * day(last_day(opens))) AS occupancy_pct
FROM spans
GROUP BY port_name, berth_id, opens
