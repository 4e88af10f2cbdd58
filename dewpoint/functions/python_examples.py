"""Example row function and predicate in plain Python, as templates for user-defined ones."""

import json
import math
import re

from pyspark.sql import Row

from dewpoint.functions.validity import (
    EVENT_TIME_RANGE,
    RESERVED_TYPE_ID,
    TYPE_ID_RANGE,
)
from dewpoint.functions.wire import QUOTED_INTEGER, QUOTED_REAL
from dewpoint.schemas import MEASURES

DECODED_ROW = "type_id int, event_time bigint, temperature double, humidity double"

# Placeholder for a message that is not a valid reading.
SENTINEL_ROW = (RESERVED_TYPE_ID, 0, 0.0, 0.0)

_INTEGER_BOUNDS = {"type_id": TYPE_ID_RANGE, "event_time": EVENT_TIME_RANGE}


def decode_payload(payload: str) -> tuple[int, int, float, float]:
    """Decode a JSON payload into the four reading fields, raising an error if it is invalid."""
    fields = json.loads(payload, parse_int=float)
    int_fields = {
        name: math.trunc(_parse_number(fields[name], QUOTED_INTEGER))
        for name in _INTEGER_BOUNDS
    }
    for name, (min_value, max_value) in _INTEGER_BOUNDS.items():
        if not min_value <= int_fields[name] <= max_value:
            raise ValueError(f"{name} is out of range")
    if int_fields["type_id"] == RESERVED_TYPE_ID:
        raise ValueError("type_id is the reserved one")
    return *int_fields.values(), *(
        _parse_number(fields[name], QUOTED_REAL) for name in MEASURES
    )


def is_reading(row: Row) -> bool:
    """Check whether a decoded row is a real reading rather than `SENTINEL_ROW`."""
    return row.type_id != RESERVED_TYPE_ID


def _parse_number(value: object, quoted_pattern: str) -> float:
    if isinstance(value, str) and not re.fullmatch(
        rf"\s*({quoted_pattern})\s*", value, re.ASCII
    ):
        raise ValueError(f"not a number: {value!r}")
    return float(value)
