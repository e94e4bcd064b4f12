"""The reports by name. Each takes a session and the location of its tables, and changes none of them."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from quaymart.learning import delays, hours, segments, traffic
from quaymart.plans import (
    calls,
    estimates,
    identity,
    network,
    occupancy,
    overview,
    ports,
    sheet_audits,
    terminal,
    trends,
    vessels,
    warehouse_audits,
)

Report = Callable[[SparkSession, str], DataFrame]

# The analyses that are published for dashboards.
STANDARD_REPORTS: tuple[Report, ...] = (
    warehouse_audits.warehouse_row_counts,
    warehouse_audits.fact_null_counts,
    ports.port_summary,
    overview.operation_details,
    vessels.vessel_productivity,
    vessels.most_active_vessels,
    vessels.most_delayed_vessels,
    terminal.berth_utilization,
    terminal.berth_comparison,
    vessels.service_performance,
    terminal.equipment_productivity,
    terminal.containers_by_equipment_type,
    trends.monthly_trend,
    trends.busiest_days,
    overview.delay_statistics,
    overview.delay_distribution,
    ports.port_idle_time,
    overview.productivity_averages,
    ports.port_productivity_ranking,
    vessels.ship_owner_statistics,
    overview.container_type_distribution,
    vessels.vessel_vs_port_average,
    vessels.efficiency_index_ranking,
    overview.export_summary,
)

# Further exact reports and audits of a warehouse.
WAREHOUSE_REPORTS: tuple[Report, ...] = (
    vessels.vessel_turnaround,
    ports.yard_utilization,
    ports.operational_kpis,
    ports.owner_port_share,
    terminal.equipment_performance,
    trends.kpi_rollup,
    trends.port_monthly_growth,
    trends.rolling_port_throughput,
    calls.call_summary,
    calls.call_productivity_rank,
    calls.turnaround_outliers,
    calls.delay_episodes,
    network.port_to_port_legs,
    warehouse_audits.referential_audit,
    warehouse_audits.uniqueness_audit,
    warehouse_audits.call_inconsistencies,
    warehouse_audits.port_name_variants,
)

# Exact reports and audits of the raw sheet and feed.
SOURCE_REPORTS: tuple[Report, ...] = (
    sheet_audits.sheet_column_profile,
    sheet_audits.fault_summary,
    sheet_audits.dimension_conflicts,
    sheet_audits.resolve_fact_keys,
    sheet_audits.derived_measure_audit,
    sheet_audits.derived_identifier_audit,
    sheet_audits.batch_stream_reconciliation,
    identity.vessel_attribute_history,
    identity.vessel_identity_clusters,
    occupancy.berth_occupancy,
    occupancy.port_peak_concurrency,
)

# Sketches, iterations and models over a warehouse.
ESTIMATE_REPORTS: tuple[Report, ...] = (
    estimates.approx_distinct_rollup,
    estimates.approx_time_percentiles,
    network.port_network_rank,
    delays.predict_call_delay,
    hours.predict_operation_hours,
    traffic.forecast_port_calls,
    segments.vessel_segments,
)

REPORTS = {
    report.__name__: report
    for report in (
        *STANDARD_REPORTS,
        *WAREHOUSE_REPORTS,
        *SOURCE_REPORTS,
        *ESTIMATE_REPORTS,
    )
}
