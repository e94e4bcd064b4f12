"""The star schema: one fact table and eight dimensions."""

from __future__ import annotations

from dataclasses import dataclass

from quaymart.model.record import FIELD_BY_NAME

_CALENDAR_TYPES = {
    "full_date": "date",
    "cal_year": "int",
    "cal_month": "int",
    "cal_day": "int",
    "iso_week": "int",
    "day_name": "string",
}


def get_column_type(column: str) -> str:
    """Return the SQL type of a warehouse column."""
    if column.endswith("_key"):
        return "bigint"
    return _CALENDAR_TYPES.get(column) or FIELD_BY_NAME[column].domain.sql_type


@dataclass(frozen=True)
class Table:
    """A warehouse table whose first column is its primary key."""

    name: str
    columns: tuple[str, ...]

    @property
    def key(self) -> str:
        return self.columns[0]

    @property
    def schema(self) -> str:
        return ", ".join(
            f"{column} {get_column_type(column)}" for column in self.columns
        )


@dataclass(frozen=True)
class Dimension(Table):
    """A dimension table whose members are identified by ``natural_key`` and may reference a ``parent`` dimension."""

    natural_key: str
    parent: Dimension | None = None

    @property
    def attributes(self) -> tuple[str, ...]:
        """The attribute columns sourced from a record, including the parent's natural key."""
        own_attributes = tuple(
            c for c in self.columns if c != self.natural_key and not c.endswith("_key")
        )
        return (
            (*own_attributes, self.parent.natural_key)
            if self.parent
            else own_attributes
        )


DATE = Dimension("dim_date", ("date_key", *_CALENDAR_TYPES), natural_key="full_date")
SHIP_OWNER = Dimension(
    "dim_ship_owner",
    ("ship_owner_key", "ship_owner_id", "ship_owner_name", "ship_owner_group"),
    natural_key="ship_owner_id",
)
VESSEL = Dimension(
    "dim_vessel",
    (
        "vessel_key",
        "imo",
        "vessel_name",
        "radio_code",
        "vessel_class",
        "loa",
        "country_code",
        "ship_owner_key",
    ),
    natural_key="imo",
    parent=SHIP_OWNER,
)
PORT = Dimension(
    "dim_port", ("port_key", "port_name", "country_code"), natural_key="port_name"
)
BERTH = Dimension(
    "dim_berth",
    ("berth_key", "berth_id", "berth_custom_grouping", "port_key"),
    natural_key="berth_id",
    parent=PORT,
)
SERVICE = Dimension(
    "dim_service",
    ("service_key", "service_id", "service_name"),
    natural_key="service_id",
)
CALL = Dimension(
    "dim_call",
    ("call_key", "call_id", "is_specific_call", "call_type"),
    natural_key="call_key",
)
EQUIPMENT = Dimension(
    "dim_equipment",
    ("equipment_key", "eqp_id", "eqp_type", "eqp_type_custom", "equipment_type"),
    natural_key="eqp_id",
)

# Parents come before the dimensions that reference them.
DIMENSIONS = (DATE, SHIP_OWNER, VESSEL, PORT, BERTH, SERVICE, CALL, EQUIPMENT)

# Dimensions that facts reference through a surrogate key looked up at load time.
FACT_DIMENSIONS = (EQUIPMENT, VESSEL, BERTH, SERVICE, PORT)

# The four roles the date dimension plays in a fact, each mapped to its source timestamp column.
DATE_ROLES = {
    "arrival_date": "arrived_at",
    "departure_date": "departed_at",
    "first_movement_date": "first_moved_at",
    "last_movement_date": "last_moved_at",
}
ARRIVAL_KEY = "arrival_date_key"
DEPARTURE_KEY = "departure_date_key"

# Loaded facts are partitioned on disk by arrival year and month, e.g. 202405. This is not part of the table schema.
ARRIVAL_MONTH = "arrival_month"

# Columns copied from the record to the fact table, in table order.
FACT_VALUES = (
    "lean_operation_time",
    "net_operation_time",
    "operation_time",
    "berth_net_operation_time",
    "berth_operation_time",
    "duration_in_hours",
    "duration_in_minutes",
    "idle_time_before_ops",
    "idle_time_after_ops",
    "anchorage_time_in_hours",
    "anchorage_time_in_day",
    "containers_handled",
    "te_tc20",
    "te_tc40",
    "te_deba",
    "te_emba",
    "te_deba_oog",
    "te_emba_oog",
    "eqp_operating_time",
    "eqp_networking_time",
    "operating_time_avg",
    "vessel_gross_prdvty",
    "vessel_net_prdvty",
    "berth_prdvty",
    "crane_operating_hours",
    "yard_capacity",
    "current_container_inventory",
    "truck_processing_time",
    "damaged_containers",
    "gate_moves",
    "operating_cycles",
    "status",
    "delay_weight",
    "te_gearbox",
    "te_hatch",
    "te_sbb",
    "te_sbtb",
    "te_twin_lift",
)

# Maps each foreign key of the fact table to the dimension it references.
FACT_FOREIGN_KEYS = {
    CALL.key: CALL,
    **{dimension.key: dimension for dimension in FACT_DIMENSIONS},
    **{f"{role}_key": DATE for role in DATE_ROLES},
}

FACT = Table("fact_port_operations", ("fact_key", *FACT_FOREIGN_KEYS, *FACT_VALUES))

TABLES: tuple[Table, ...] = (*DIMENSIONS, FACT)
