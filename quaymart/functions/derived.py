"""Business rules that a terminal uses to compute a record's derived fields.

Each function returns a mapping from cleaned field name to a SQL expression over cleaned values. Nulls
propagate. Measures use fixed-point arithmetic in integer hundredths, which is exact and fast.
"""

from __future__ import annotations

from quaymart.functions.calendar import MICROS_PER_HOUR, micros_between
from quaymart.functions.exact import to_scaled_integer, rounded_quotient

# Move types that sum to a call's container total.
CONTAINER_KINDS = ("te_tc20", "te_tc40", "te_deba", "te_emba")

# Maps each productivity measure to the hours column used as its denominator.
PRODUCTIVITY_HOURS = {
    "vessel_gross_prdvty": "operation_time",
    "vessel_net_prdvty": "net_operation_time",
    "berth_prdvty": "berth_operation_time",
}

MEASURE_INPUTS = (
    "arrived_at",
    "departed_at",
    "anchorage_time_in_hours",
    *CONTAINER_KINDS,
    *PRODUCTIVITY_HOURS.values(),
)
IDENTIFIER_INPUTS = ("ship_owner_name", "call_key", "imo")


def derived_measures() -> dict[str, str]:
    """Return SQL for durations, the container total and productivity rates. Rates use a minimum of one hour."""
    scaled_duration = rounded_quotient(
        micros_between("arrived_at", "departed_at"), f"{MICROS_PER_HOUR // 100}"
    )
    container_total = " + ".join(f"bigint({kind})" for kind in CONTAINER_KINDS)

    def scaled_hourly_rate(hours_col: str) -> str:
        return rounded_quotient(
            f"({container_total}) * 10000",
            to_scaled_integer(f"IF({hours_col} < 1, 1, {hours_col})", 2),
        )

    return {
        "duration_in_hours": f"{scaled_duration} / 100",
        "duration_in_minutes": f"{scaled_duration} * 60 div 100",
        "anchorage_time_in_day": f"{rounded_quotient(to_scaled_integer('anchorage_time_in_hours', 2), '24')} / 100",
        "containers_handled": container_total,
        **{
            name: f"{scaled_hourly_rate(hours_col)} / 100"
            for name, hours_col in PRODUCTIVITY_HOURS.items()
        },
    }


def derived_identifiers() -> dict[str, str]:
    """Return SQL that derives the call ID and radio code from the naming rules."""
    return {
        "call_id": "upper(left(ship_owner_name, 3)) || '_' || string(call_key)",
        "radio_code": "'RC' || right(imo, 4)",
    }
