"""Schema of the raw record: 66 fields describing one call handled by one equipment unit."""

from __future__ import annotations

from dataclasses import dataclass, replace
from enum import Enum


class FieldKind(Enum):
    """The logical type of a field, which determines how its cells are parsed."""

    KEY = "bigint"
    COUNT = "int"
    MEASURE = "decimal"
    TEXT = "string"
    FLAG = "boolean"
    TIME = "timestamp_ntz"


class RejectReason(str, Enum):
    """The reason a record is rejected."""

    BAD_TYPE = "bad_type"
    CALL_ID_CONFLICT = "call_id_conflict"
    CORRUPT_JSON = "corrupt_json"
    DECIMAL_OVERFLOW = "decimal_overflow"
    NULL_CALL_KEY = "null_call_key"
    VARCHAR_OVERFLOW = "varchar_overflow"


@dataclass(frozen=True)
class Domain:
    """The type and constraints of a field.

    A record is rejected if a ``required`` field is missing or a ``can_refuse`` field is invalid.
    ``all_digits`` text may have a trailing ``.0`` from being stored as a float in a spreadsheet.
    """

    kind: FieldKind
    max_length: int | None = None
    scale: int = 2
    required: bool = False
    can_refuse: bool = True
    all_digits: bool = False

    @property
    def sql_type(self) -> str:
        return (
            f"decimal(10,{self.scale})"
            if self.kind is FieldKind.MEASURE
            else self.kind.value
        )


@dataclass(frozen=True)
class Field:
    """A record field with its source, raw and warehouse names.

    ``source`` is the JSON key and workbook header, ``column`` is the raw column name in a
    sheet, and ``name`` is the cleaned column name used in the warehouse.
    """

    source: str
    column: str
    name: str
    domain: Domain


def _make_field(
    kind: FieldKind, source: str, name: str | None = None, **domain_kwargs
) -> Field:
    return Field(
        source, source.lower(), name or source.lower(), Domain(kind, **domain_kwargs)
    )


def _text(source: str, max_length: int, name: str | None = None) -> Field:
    return _make_field(FieldKind.TEXT, source, name, max_length=max_length)


def _measure_field(source: str, name: str | None = None, scale: int = 2) -> Field:
    return _make_field(FieldKind.MEASURE, source, name, scale=scale)


def _count_field(source: str, name: str | None = None) -> Field:
    return _make_field(FieldKind.COUNT, source, name)


def _time_field(source: str, name: str) -> Field:
    return _make_field(FieldKind.TIME, source, name, can_refuse=False)


# The fields that terminals send, in sheet order, with the warehouse's length limits.
FIELDS: tuple[Field, ...] = (
    _make_field(FieldKind.KEY, "Call_Key", required=True),
    _text("Call_ID", 100),
    _time_field("Arvl_Dt", "arrived_at"),
    _time_field("Dptr_Dt", "departed_at"),
    _time_field("First_Movement_Dt", "first_moved_at"),
    _time_field("Last_Movement_Dt", "last_moved_at"),
    _make_field(FieldKind.KEY, "Terminal_Site_Key", can_refuse=False),
    replace(_text("Type", 100, "call_type"), column="call_type"),
    _measure_field("DurationInHours", "duration_in_hours"),
    _count_field("DurationInMinutes", "duration_in_minutes"),
    _measure_field("IdleTimeBeforeOps", "idle_time_before_ops"),
    _measure_field("IdleTimeAfterOps", "idle_time_after_ops"),
    _text("Service_ID", 100),
    _text("Service_Nm", 255, "service_name"),
    _text("BerthID", 50, "berth_id"),
    _text("BerthCustomGrouping", 100, "berth_custom_grouping"),
    _text("VesselName", 255, "vessel_name"),
    _make_field(FieldKind.TEXT, "IMO", max_length=20, all_digits=True),
    _text("RadioCode", 50, "radio_code"),
    _text("VesselClass", 100, "vessel_class"),
    _measure_field("LOA"),
    _text("CountryCode", 5, "country_code"),
    _text("ShipOwner_Id", 50, "ship_owner_id"),
    _text("ShipOwnerName", 255, "ship_owner_name"),
    _text("ShipOwnerGroup", 255, "ship_owner_group"),
    _make_field(FieldKind.FLAG, "IsSpecificCall", "is_specific_call"),
    _measure_field("AnchorageTimeInHours", "anchorage_time_in_hours"),
    _measure_field("AnchorageTimeInDay", "anchorage_time_in_day"),
    _count_field("TE_TC20"),
    _count_field("TE_TC40"),
    _count_field("TE_DEBA"),
    _count_field("TE_EMBA"),
    _count_field("TE_DEBA_OOG"),
    _count_field("TE_EMBA_OOG"),
    _count_field("TE_GearBox"),
    _count_field("TE_Hatch"),
    _count_field("TE_SBB"),
    _count_field("TE_SBTB"),
    _count_field("TE_Twin_Lift"),
    _measure_field("Vessel_Gross_Prdvty"),
    _measure_field("Vessel_Net_Prdvty"),
    _measure_field("Berth_Prdvty"),
    _make_field(FieldKind.KEY, "Eqp_Key", can_refuse=False),
    _measure_field("Operating_Time", "eqp_operating_time"),
    _measure_field("Networking_Time", "eqp_networking_time"),
    _text("Eqp_ID", 50),
    _text("Eqp_Type", 100),
    _text("Eqp_Type_Custom", 100),
    _measure_field("Operating_Time_Avg"),
    _text("status", 50),
    _measure_field("Delay_Weight", scale=4),
    _text("port_name", 255),
    _count_field("Containers_Handled"),
    _measure_field("Crane_Operating_Hours"),
    _measure_field("Yard_Capacity"),
    _measure_field("Current_Container_Inventory"),
    _measure_field("Truck_Processing_Time"),
    _count_field("Damaged_Containers"),
    _count_field("Gate_Moves"),
    _count_field("Operating_Cycles"),
    _text("Equipment_Type", 100),
    _measure_field("Lean_Operation_Time"),
    _measure_field("Net_Operation_Time"),
    _measure_field("Operation_Time"),
    _measure_field("Berth_Net_Operation_Time"),
    _measure_field("Berth_Operation_Time"),
)

FIELD_BY_NAME = {field.name: field for field in FIELDS}

# Messages contain every field except the sender's internal equipment key.
MESSAGE_FIELDS = tuple(field for field in FIELDS if field.name != "eqp_key")

# The two statuses that reports count; other spellings count as neither.
DELAYED = "delayed"
NOT_DELAYED = "non delayed"


def get_fields(*names: str) -> tuple[Field, ...]:
    """Look up fields by their cleaned column names."""
    return tuple(FIELD_BY_NAME[name] for name in names)
