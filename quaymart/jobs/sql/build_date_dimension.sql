-- The calendar of the loadable rows.
WITH days AS (
    SELECT DISTINCT unnest([arrived_at, departed_at, first_moved_at, last_moved_at])::DATE AS full_date
    FROM {{screened_sheet}} WHERE reasons IS NULL
)
SELECT
    full_date,
    row_number() OVER (ORDER BY full_date) AS date_key,
    year(full_date)::INTEGER AS cal_year,
    month(full_date)::INTEGER AS cal_month,
    day(full_date)::INTEGER AS cal_day,
    week(full_date)::INTEGER AS iso_week,
    dayname(full_date) AS day_name
FROM days WHERE full_date IS NOT NULL
