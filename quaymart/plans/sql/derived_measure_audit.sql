-- The reported figures that are missing or differ from what their inputs give.
WITH records AS (
    SELECT
        *,
        round(date_diff('microsecond', arrived_at, departed_at) / 36000000)::BIGINT AS stay_cents,
        te_tc20::BIGINT + te_tc40 + te_deba + te_emba AS total
    FROM {{sheet_records}}
),
paces (place, field_name, reported, total, hours) AS (
    SELECT place, 'vessel_gross_prdvty', vessel_gross_prdvty, total, operation_time FROM records
    UNION ALL SELECT place, 'vessel_net_prdvty', vessel_net_prdvty, total, net_operation_time FROM records
    UNION ALL SELECT place, 'berth_prdvty', berth_prdvty, total, berth_operation_time FROM records
),
figures (row_no, field_name, reported, derived) AS (
    SELECT place, field_name, reported::DOUBLE, round(10000 * total / (100 * if(hours < 1, 1, hours)))::BIGINT / 100
    FROM paces
    UNION ALL SELECT place, 'durationinhours', duration_in_hours, stay_cents / 100 FROM records
    UNION ALL SELECT place, 'durationinminutes', duration_in_minutes, 60 * stay_cents // 100 FROM records
    UNION ALL SELECT place, 'containers_handled', containers_handled, total FROM records
    UNION ALL
    SELECT place, 'anchoragetimeinday', anchorage_time_in_day, round(100 * anchorage_time_in_hours / 24)::BIGINT / 100
    FROM records
)
SELECT * FROM figures WHERE derived IS NOT NULL AND reported IS DISTINCT FROM derived
