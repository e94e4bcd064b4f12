"""Synthetic tables covering edge cases that can occur in real data.

Keys are skewed: a third of the rows share one call, vessel, port, berth or equipment unit. Values
come from small pools, so ties, rounding midpoints and zero divisors are common. The data includes
nulls, orphaned foreign keys, duplicates, unparseable cells and deliberately corrupted payloads.
"""

import random
from datetime import date, datetime, timedelta
from decimal import Decimal

from quaymart.model.record import FIELDS, FieldKind
from quaymart.model.star import DATE_ROLES, FACT_VALUES, get_column_type
from tests.builders import make_message

_PORTS = ["Ålhavn", "ålhavn", "Ålhavn ", "Brakwater", 'Cape "Two", East', "Dunmere"]
_NAMES = ["Tern", "Tern", "Große Möwe", "Back\\slash", "Two\nlines", "😀 Gull", None]
_STATUSES = [
    "delayed",
    "delayed",
    "delayed",
    "non delayed",
    "non delayed",
    "Delayed",
    None,
]
_MEASURES = [
    "0",
    "0.01",
    "0.30",
    "0.60",
    "0.80",
    "1.25",
    "2.50",
    "7.75",
    "-1.25",
    "30.00",
    None,
]
_COUNTS = [0, 1, 2, 3, 40, 40, -5, None]
_EDGE_CASE_CELLS = {
    FieldKind.KEY: ["", "7.9", "1e1", "x", "9223372036854775808"],
    FieldKind.COUNT: [
        " NaN ",
        "-1.9",
        "2147483647.9",
        "2147483648",
        "1e3",
        "12 approx",
        "Infinity",
    ],
    FieldKind.MEASURE: [
        "none",
        "1.005",
        "-1.005",
        "99999999.995",
        ".5",
        "2.5e1",
        "1,5",
        "1e400",
    ],
    FieldKind.TEXT: ["NaT", " ", "x" * 300, " padded "],
    FieldKind.FLAG: ["maybe", " Y ", "nan"],
    FieldKind.TIME: [
        "2024-02-30",
        "soon",
        "2024-03-10T02:30:00.25+05:00",
        "2024-03-31",
        "1999-12-31 23:59Z",
    ],
}

# Start of daylight saving time in New York, when clocks skip an hour.
_DST_TRANSITION = datetime(2024, 3, 10)


def generate_edge_case_tables(seed: int = 0) -> dict[str, list[dict]]:
    """Generate all input tables except the workbooks, keyed by table name."""
    rng = random.Random(seed)
    records = [_generate_raw_record(rng) for _ in range(400)]
    records += rng.choices(records, k=40)
    sheet_rows = [
        {**record, "row_no": 3 * index} for index, record in enumerate(records)
    ]
    rng.shuffle(sheet_rows)
    tables = {
        "operation_sheet": sheet_rows,
        "operation_messages": _generate_messages(rng),
        **_generate_dimensions(rng),
        **_generate_facts(rng),
    }
    return tables | _generate_corrections(rng)


def _generate_skewed_key(rng: random.Random, cardinality: int) -> int:
    return 1 if rng.random() < 1 / 3 else rng.randrange(cardinality)


def _generate_raw_record(rng: random.Random) -> dict:
    value_pools = {
        FieldKind.MEASURE: _MEASURES,
        FieldKind.TEXT: _NAMES,
        FieldKind.FLAG: ["true", "F", None],
    }
    record = {
        field.column: rng.choice(value_pools.get(field.domain.kind, _COUNTS))
        for field in FIELDS
    }
    call_key = _generate_skewed_key(rng, 200)
    vessel_key = _generate_skewed_key(rng, 40)
    arrival = _DST_TRANSITION + timedelta(
        days=rng.choice([-10, 0, 0, 0, 21]), minutes=10 * rng.randrange(24)
    )
    record |= {
        "call_key": call_key,
        "call_id": rng.choice(
            [f"C{call_key}"] * 8 + [f"C{_generate_skewed_key(rng, 200)}", None]
        ),
        "imo": rng.choice(
            [f"{9000000 + vessel_key}"] * 8 + [f"{9000000 + vessel_key}.0", None]
        ),
        "radiocode": f"R{(vessel_key + rng.randrange(2)) // 3}",
        "countrycode": rng.choice(["XA", "XA", "XB", None]),
        "shipowner_id": rng.choice([f"O{rng.randrange(9)}", "O1", None]),
        "port_name": [*_PORTS, "Newquay", None][_generate_skewed_key(rng, 8)],
        "berthid": f"B{_generate_skewed_key(rng, 12)}",
        "service_id": f"S{rng.randrange(6)}",
        "eqp_id": f"E{_generate_skewed_key(rng, 20)}",
        "status": rng.choice(_STATUSES),
        "arvl_dt": arrival,
        "dptr_dt": arrival
        + timedelta(seconds=rng.choice([-18, 0, 18, 600, 3600, 86_400, 4_000_000])),
        "first_movement_dt": arrival.isoformat(),
        "last_movement_dt": None,
    }
    for field in rng.sample(FIELDS, rng.choice([0, 0, 1, 2])):
        record[field.column] = rng.choice(_EDGE_CASE_CELLS[field.domain.kind])
    return {
        column: None if value is None else str(value)
        for column, value in record.items()
    }


def _generate_messages(rng: random.Random) -> list[dict]:
    """Generate messages in delivery order, which matches offset order except for redeliveries."""
    messages = []
    for offset in range(0, 600, 2):
        message = make_message(offset, **_generate_raw_record(rng))
        message["received_at"] = _DST_TRANSITION + timedelta(
            minutes=15 * rng.randrange(120)
        )
        if messages and rng.random() < 0.15:
            duplicate_payload = rng.choice(messages)["payload"]
            payload = message["payload"]
            message["payload"] = rng.choice(
                [
                    duplicate_payload,
                    duplicate_payload,
                    duplicate_payload,
                    None,
                    "",
                    "[]",
                    "{}",
                    payload[:-9],
                    payload + "}",
                ]
            )
        messages.append(message)
        if rng.random() < 0.1:
            messages.append(rng.choice(messages))
    return messages


def _generate_corrections(rng: random.Random) -> dict[str, list[dict]]:
    """Generate corrections for rejected, loaded and unknown records; a third target the same record."""
    rows = [
        {**_generate_raw_record(rng), "row_no": _generate_skewed_key(rng, 500)}
        for _ in range(500)
    ]
    messages = [
        make_message(2 * _generate_skewed_key(rng, 320), **_generate_raw_record(rng))
        for _ in range(400)
    ]
    return {
        name: [
            {**record, "correction_id": 3 * index}
            for index, record in enumerate(records)
        ]
        for name, records in (
            ("sheet_corrections", rows),
            ("message_corrections", messages),
        )
    }


def _generate_dimensions(rng: random.Random) -> dict[str, list[dict]]:
    def generate_rows(
        num_rows: int,
        surrogate_key: str,
        natural_key: str,
        prefix: str,
        *text_columns: str,
        **foreign_key_cardinalities: int,
    ) -> list[dict]:
        return [
            {
                surrogate_key: index,
                natural_key: (
                    f"{9000000 + index}" if natural_key == "imo" else f"{prefix}{index}"
                ),
                **{column: rng.choice(_NAMES) for column in text_columns},
                **{
                    foreign_key: rng.choice([*range(cardinality), None])
                    for foreign_key, cardinality in foreign_key_cardinalities.items()
                },
            }
            for index in range(num_rows)
        ]

    days = [
        date(2021, 12, 20) + timedelta(days=year_offset + day_offset)
        for year_offset in (0, 365)
        for day_offset in range(0, 105, 7)
    ]
    days = rng.sample(
        [*days, date(1970, 1, 1), date(2021, 12, 26), date(2022, 1, 16)], len(days) + 3
    )
    return {
        "dim_date": [
            {
                "date_key": key,
                "full_date": day,
                "cal_year": day.year,
                "cal_month": day.month,
                "cal_day": day.day,
            }
            for key, day in enumerate(days)
        ],
        "dim_port": [
            {"port_key": key, "port_name": name} for key, name in enumerate(_PORTS)
        ],
        "dim_ship_owner": generate_rows(
            6,
            "ship_owner_key",
            "ship_owner_id",
            "O",
            "ship_owner_name",
            "ship_owner_group",
        ),
        "dim_vessel": generate_rows(
            25, "vessel_key", "imo", "", "vessel_name", "vessel_class", ship_owner_key=7
        ),
        "dim_berth": generate_rows(
            8, "berth_key", "berth_id", "B", "berth_custom_grouping", port_key=7
        ),
        "dim_service": generate_rows(
            4, "service_key", "service_id", "S", "service_name"
        ),
        "dim_call": generate_rows(80, "call_key", "call_id", "C", "call_type"),
        "dim_equipment": generate_rows(
            12,
            "equipment_key",
            "eqp_id",
            "E",
            "eqp_type",
            "eqp_type_custom",
            "equipment_type",
        ),
    }


def _generate_facts(rng: random.Random) -> dict[str, list[dict]]:
    # Each key range is slightly larger than its dimension, which produces orphaned foreign keys.
    key_cardinalities = {
        "vessel_key": 27,
        "port_key": 7,
        "berth_key": 10,
        "service_key": 6,
        "equipment_key": 15,
    }
    key_cardinalities |= {f"{role}_key": 35 for role in DATE_ROLES}
    value_pools = {"int": [*_COUNTS * 20, 2**31 - 1], "string": _STATUSES}
    measures = [
        None if text is None else Decimal(text)
        for text in (*_MEASURES * 20, "999999.99")
    ]
    facts = []
    for _ in range(700):
        fact = {
            column: rng.choice(value_pools.get(get_column_type(column), measures))
            for column in FACT_VALUES
        }
        fact |= {
            key: None if rng.random() < 0.05 else _generate_skewed_key(rng, cardinality)
            for key, cardinality in key_cardinalities.items()
        }
        if fact["port_key"] in (2, 3):
            fact["berth_prdvty"] = fact["yard_capacity"] = fact[
                "idle_time_before_ops"
            ] = None
        facts.append({**fact, "call_key": _generate_skewed_key(rng, 400)})
    facts += rng.choices(facts[:10], k=30)
    fact_keys = rng.sample(range(5000), len(facts))
    return {
        "fact_port_operations": [
            {**fact, "fact_key": key} for key, fact in zip(fact_keys, facts)
        ]
    }
