-- Moves of each kind, and the shares of both box sizes.
SELECT
    sum(te_tc20)::BIGINT AS tc20_total,
    sum(te_tc40)::BIGINT AS tc40_total,
    sum(te_deba)::BIGINT AS deba_total,
    sum(te_emba)::BIGINT AS emba_total,
    sum(te_deba_oog)::BIGINT AS deba_oog_total,
    sum(te_emba_oog)::BIGINT AS emba_oog_total,
    round(10000 * tc20_total / nullif(sum(containers_handled), 0))::BIGINT / 100 AS tc20_percentage,
    round(10000 * tc40_total / nullif(sum(containers_handled), 0))::BIGINT / 100 AS tc40_percentage,
    sum(containers_handled)::BIGINT AS total_containers
FROM fact_port_operations WHERE containers_handled > 0
