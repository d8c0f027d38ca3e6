"""Column -> Column helpers. All are native Spark expressions (no Python UDFs)."""

from featurewright.functions.time import (
    ceil_epoch,
    epoch_micros,
    epoch_seconds_of_micros,
    floor_epoch,
    is_weekend_local,
    month_id,
    time_of_day_micros,
    utc_date,
)
from featurewright.functions.numbers import is_missing, parse_number, present
from featurewright.functions.hashing import unit_hash

__all__ = [
    "ceil_epoch",
    "epoch_micros",
    "epoch_seconds_of_micros",
    "floor_epoch",
    "is_weekend_local",
    "month_id",
    "time_of_day_micros",
    "utc_date",
    "is_missing",
    "parse_number",
    "present",
    "unit_hash",
]
