"""Column expressions used by the operators: hashes, times, names and JSON."""

from starforge.functions.hashing import loose_text, row_fingerprint, row_hash, strict_text
from starforge.functions.times import (
    date_key,
    epoch_seconds,
    parse_iso_local,
    time_of_day,
    two_digit_hour,
    two_digit_minute,
)

__all__ = [
    "date_key", "epoch_seconds",
    "loose_text", "parse_iso_local",
    "row_fingerprint", "row_hash", "strict_text", "time_of_day", "two_digit_hour",
    "two_digit_minute",
]
