-- The sheet against the feed, call by call.
WITH sheet AS (
    SELECT call_key, count(*) AS size, max(containers_handled) AS sheet_containers FROM {{sheet_records}} GROUP BY ALL
),
feed AS (
    SELECT call_key, count(*) AS size, max(containers_handled) AS stream_containers
    FROM {{message_records}} GROUP BY ALL
)
SELECT
    call_key,
    coalesce(sheet.size, 0) AS sheet_rows,
    coalesce(feed.size, 0) AS stream_messages,
    sheet_containers,
    stream_containers,
    CASE
        WHEN feed.size IS NULL THEN 'sheet_only'
        WHEN sheet.size IS NULL THEN 'stream_only'
        WHEN sheet_containers IS DISTINCT FROM stream_containers THEN 'different'
        ELSE 'same'
    END AS verdict
FROM sheet FULL JOIN feed USING (call_key)
WHERE call_key IS NOT NULL
