"""Three levels of validation for typed readings: valid type and time, complete, and finite."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col

# Producers use this type id to flag an invalid reading.
RESERVED_TYPE_ID = -1

# Inclusive bounds: a signed 32-bit id, and epoch milliseconds for the years 1970 to 9999.
TYPE_ID_RANGE = (-(2**31), 2**31 - 1)
EVENT_TIME_RANGE = (0, 253_402_300_799_999)


def is_finite(value: Column | str) -> Column:
    """Check whether `value` is finite: false for NaN or infinity, null for null input."""
    return F.abs(value) < math.inf


def has_valid_type_and_time() -> Column:
    """Check that `type_id` is not reserved and `event_time` is in range."""
    return (col("type_id") != RESERVED_TYPE_ID) & col("event_time").between(
        *EVENT_TIME_RANGE
    )


def is_complete() -> Column:
    """Check that the type and time are valid and both measures are non-null.

    Used to filter the input to summaries. Non-finite measures are allowed.
    """
    return (
        has_valid_type_and_time()
        & col("temperature").isNotNull()
        & col("humidity").isNotNull()
    )


def has_finite_measures() -> Column:
    """Check that the type and time are valid and both measures are finite.

    Used to filter the input to statistics.
    """
    return has_valid_type_and_time() & is_finite("temperature") & is_finite("humidity")
