"""Extract date and time parts from epoch seconds, independently of the session time zone."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

HOUR_SECONDS = 3600
DAY_SECONDS = 24 * HOUR_SECONDS

# The calendar repeats every 400 years, so any bigint modulo this cycle fits the valid date range.
CALENDAR_CYCLE_SECONDS = 146_097 * DAY_SECONDS


def _to_local_seconds(seconds: Column | str, zone: str) -> Column | str:
    if zone == "UTC":
        return seconds
    return F.unix_seconds(F.from_utc_timestamp(F.timestamp_seconds(seconds), zone))


def hour_of_day(seconds: Column | str, zone: str = "UTC") -> Column:
    """Return the local hour (0 to 23) in ``zone``."""
    return (F.pmod(_to_local_seconds(seconds, zone), DAY_SECONDS) / HOUR_SECONDS).cast(
        "int"
    )


def day_of_month(seconds: Column | str, zone: str = "UTC") -> Column:
    """Return the day of the month (1 to 31) in ``zone``."""
    days = (
        F.pmod(_to_local_seconds(seconds, zone), CALENDAR_CYCLE_SECONDS) / DAY_SECONDS
    )
    return F.dayofmonth(F.date_from_unix_date(days.cast("int")))


def unwrap_day(day: Column, first_day: int = 27, month_length: int = 31) -> Column:
    """Make day numbers monotonic across one month boundary: 27, 31, 1, 3 become 27, 31, 32, 34."""
    return F.when(day < first_day, day + month_length).otherwise(day)


def log_day(seconds: Column | str, zone: str = "UTC") -> Column:
    """Return the unwrapped day of the month, the period key for logs that start on the 27th."""
    return unwrap_day(day_of_month(seconds, zone))


def epoch_day(seconds: Column | str, zone: str = "UTC") -> Column:
    """Return days since the Unix epoch, the period key for logs that span more than a month."""
    return F.floor(F.try_divide(_to_local_seconds(seconds, zone), F.lit(DAY_SECONDS)))


def band_flags(
    value: Column, bands: Iterable[tuple[int, int]], prefix: str
) -> dict[str, Column]:
    """Return a 0/1 flag named ``{prefix}{low}{high}`` per band. Bands are inclusive and may overlap."""
    return {
        f"{prefix}{low}{high}": value.between(low, high).cast("int")
        for low, high in bands
    }
