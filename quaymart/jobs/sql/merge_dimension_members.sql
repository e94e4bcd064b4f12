-- The vessels and ports after the sheet is added, each with the main member of its group, which takes over its rows.
WITH loadable AS (FROM {{screened_sheet_against_stored}} WHERE reasons IS NULL),
new_berths AS (
    SELECT DISTINCT ON (berth_id) port_name
    FROM loadable ANTI JOIN dim_berth USING (berth_id) WHERE berth_id IS NOT NULL ORDER BY place
),
uses (dimension, natural_key, is_fact, is_berth) AS (
    SELECT 'dim_vessel', imo, fact_key IS NOT NULL, false
    FROM dim_vessel LEFT JOIN fact_port_operations USING (vessel_key)
    UNION ALL SELECT 'dim_vessel', imo, true, false FROM loadable
    UNION ALL
    SELECT 'dim_port', port_name, fact_key IS NOT NULL, false
    FROM dim_port LEFT JOIN fact_port_operations USING (port_key)
    UNION ALL SELECT 'dim_port', port_name, true, false FROM loadable
    UNION ALL SELECT 'dim_port', port_name, false, true FROM dim_port JOIN dim_berth USING (port_key)
    UNION ALL SELECT 'dim_port', port_name, false, true FROM new_berths
),
members AS (
    SELECT dimension, natural_key, count(*) FILTER (is_fact) AS facts_before, count(*) FILTER (is_berth) AS berths
    FROM uses WHERE natural_key IS NOT NULL GROUP BY ALL
),
grouped AS (
    SELECT members.*,
        first(natural_key) OVER (alike ORDER BY facts_before DESC, natural_key) AS main_natural_key,
        sum(facts_before) OVER alike AS all_facts,
        sum(berths) OVER alike AS all_berths
    FROM members LEFT JOIN {{vessel_identity_clusters}} ON natural_key = imo
    WINDOW alike AS (
        PARTITION BY dimension,
            if(dimension = 'dim_port', lower(trim(natural_key, ' ')), coalesce(cluster_id, natural_key))
    )
)
SELECT dimension, natural_key, main_natural_key, facts_before, natural_key = main_natural_key AS is_kept,
    if(is_kept, all_facts, 0)::BIGINT AS facts_after,
    CASE WHEN dimension = 'dim_port' THEN if(is_kept, all_berths, 0)::BIGINT END AS berths_after
FROM grouped
