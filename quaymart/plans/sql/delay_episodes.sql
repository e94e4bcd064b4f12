-- The chains of delayed calls that follow each other on a vessel or at a berth.
WITH RECURSIVE calls AS (
    SELECT call_key, vessel_key, berth_key, full_date, status = 'delayed' AS delayed
    FROM {{first_facts}} JOIN dim_date ON date_key = arrival_date_key
),
neighbours AS (
    SELECT call_key, lag(call_key) OVER queue AS other
    FROM calls UNPIVOT (queue_key FOR queue_kind IN (vessel_key, berth_key))
    WINDOW queue AS (PARTITION BY queue_kind, queue_key ORDER BY full_date, call_key)
    QUALIFY delayed AND lag(delayed) OVER queue AND full_date - lag(full_date) OVER queue <= 14
),
links AS (FROM neighbours UNION SELECT other, call_key FROM neighbours),
reach (origin, call_key) AS (
    SELECT call_key, call_key FROM calls WHERE delayed
    UNION
    SELECT origin, other FROM reach JOIN links USING (call_key) WHERE origin < other
)
SELECT call_key, episode_id, count(*) OVER episode AS episode_calls, min(full_date) OVER episode AS episode_start
FROM (SELECT call_key, min(origin) AS episode_id FROM reach GROUP BY call_key) JOIN calls USING (call_key)
WINDOW episode AS (PARTITION BY episode_id)
