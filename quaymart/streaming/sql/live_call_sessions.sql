-- Each burst of a call's messages without a pause of more than 30 minutes.
WITH marked AS (
    SELECT *, lag(received_at) OVER (PARTITION BY call_key ORDER BY received_at) AS previous_at
    FROM {{message_records}} WHERE call_key IS NOT NULL
),
numbered AS (
    SELECT
        *,
        count(*) FILTER (received_at > previous_at + INTERVAL 30 MINUTES)
            OVER (PARTITION BY call_key ORDER BY received_at) AS pauses
    FROM marked
)
SELECT
    call_key,
    min(received_at) AS session_start,
    max(received_at) AS session_end,
    count(*) AS messages,
    count(DISTINCT eqp_id) AS equipment_units,
    sum(eqp_operating_time)::DOUBLE AS equipment_hours
FROM numbered
GROUP BY call_key, pauses
