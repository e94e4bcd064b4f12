-- Moves of each kind per equipment type.
SELECT
    equipment_type,
    sum(te_tc20)::BIGINT AS tc20_containers,
    sum(te_tc40)::BIGINT AS tc40_containers,
    sum(te_deba)::BIGINT AS deba_containers,
    sum(te_emba)::BIGINT AS emba_containers,
    sum(te_deba_oog)::BIGINT AS deba_oog,
    sum(te_emba_oog)::BIGINT AS emba_oog,
    count(DISTINCT call_key) AS operations
FROM fact_port_operations JOIN dim_equipment USING (equipment_key)
GROUP BY equipment_type HAVING equipment_type IS NOT NULL
ORDER BY operations DESC, equipment_type
