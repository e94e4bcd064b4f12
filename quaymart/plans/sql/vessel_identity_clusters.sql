-- The ship numbers that chains of shared names and radio codes connect.
WITH RECURSIVE sightings AS (
    SELECT imo, vessel_name, radio_code, count(*) AS size FROM {{sheet_records}} WHERE imo IS NOT NULL GROUP BY ALL
),
links AS (
    SELECT DISTINCT a.imo, b.imo AS other FROM sightings AS a JOIN sightings AS b USING (vessel_name, radio_code)
),
reach (origin, imo) AS (
    SELECT imo, imo FROM sightings
    UNION
    SELECT origin, other FROM reach JOIN links USING (imo) WHERE origin < other
)
SELECT
    imo,
    cluster_id,
    count(*) OVER (PARTITION BY cluster_id) AS cluster_size,
    first(imo) OVER (PARTITION BY cluster_id ORDER BY size DESC, imo) AS main_imo
FROM (SELECT imo, min(origin) AS cluster_id FROM reach GROUP BY imo)
JOIN (SELECT imo, sum(size) AS size FROM sightings GROUP BY imo) USING (imo)
