-- Each run of a vessel's rows that agree in name, flag and owner.
WITH numbered AS (
    SELECT
        *,
        row_number() OVER (PARTITION BY imo ORDER BY arrived_at, place) AS nth,
        row_number() OVER (PARTITION BY imo, vessel_name, country_code, ship_owner_id ORDER BY arrived_at, place)
            AS nth_alike
    FROM {{sheet_records}} WHERE imo IS NOT NULL AND arrived_at IS NOT NULL
)
SELECT
    imo,
    row_number() OVER vessel AS version_no,
    vessel_name,
    country_code,
    ship_owner_id,
    min(arrived_at) AS valid_from,
    lead(min(arrived_at)) OVER vessel AS valid_to,
    count(*) AS row_count
FROM numbered
GROUP BY imo, vessel_name, country_code, ship_owner_id, nth - nth_alike
WINDOW vessel AS (PARTITION BY imo ORDER BY min(nth))
