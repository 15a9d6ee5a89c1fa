"""Column expressions shared by the operators.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation; none needs a Python UDF.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Health classes, in queue severity order, plus the healthy class.
OFFLINE, LOW_BIKES, LOW_DOCKS, HEALTHY = "offline", "low_bikes", "low_docks", "healthy"
HEALTH_STATUSES = (OFFLINE, LOW_BIKES, LOW_DOCKS, HEALTHY)

# Default thresholds: a station is low at or below 3 bikes or 3 docks.
DEFAULT_LOW_BIKE_THRESHOLD = 3
DEFAULT_LOW_DOCK_THRESHOLD = 3

# Service area: latitude 40.0 to 41.5 and longitude -75.0 to -72.5, inclusive.
SERVICE_AREA = (40.0, 41.5, -75.0, -72.5)

# Flag spellings accepted in status feeds, compared after trimming and lower-casing.
TRUE_FLAGS = ("true", "1")
FALSE_FLAGS = ("false", "0")

MICROS_PER_SECOND = 1_000_000
# 0001-01-01 and 9999-12-31T23:59:59 in UTC.
MIN_EPOCH_SECONDS, MAX_EPOCH_SECONDS = -62_135_596_800, 253_402_300_799
MICROS_PER_HOUR = 3_600 * MICROS_PER_SECOND
MICROS_PER_DAY = 24 * MICROS_PER_HOUR


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def normalized_flag(c: Column | str) -> Column:
    """Flag text without surrounding white space, lower-cased.

    A plain character trim, not a regular expression: this runs on three
    flags of every status row.
    """
    return F.lower(F.btrim(_col(c), F.lit(" \t\n\r\f\u000b")))


def flag_to_bool(c: Column | str) -> Column:
    """'true'/'1' to true, 'false'/'0' to false, anything else to NULL.

    Exact spellings are matched first, so only unusual text pays for the
    trim and lower-casing.
    """
    raw = _col(c)
    n = normalized_flag(c)
    return (F.when(raw.isin(*TRUE_FLAGS), F.lit(True)).when(raw.isin(*FALSE_FLAGS), F.lit(False))
            .when(n.isin(*TRUE_FLAGS), F.lit(True)).when(n.isin(*FALSE_FLAGS), F.lit(False)))


def flag_unreadable(c: Column | str) -> Column:
    """True for a non-NULL flag that is none of the accepted spellings."""
    raw = _col(c)
    return (F.when(raw.isNull() | raw.isin(*TRUE_FLAGS, *FALSE_FLAGS), F.lit(False))
            .otherwise(~normalized_flag(c).isin(*TRUE_FLAGS, *FALSE_FLAGS)))


def health_status(is_installed: Column | str, is_renting: Column | str, is_returning: Column | str,
                  bikes: Column | str, docks: Column | str,
                  low_bike_threshold: Column | int, low_dock_threshold: Column | int) -> Column:
    """Classify one snapshot; the first matching rule wins.

    offline when any service flag is false, low_bikes at or below the bike
    threshold, low_docks at or below the dock threshold, otherwise healthy.
    """
    offline = ~_col(is_installed) | ~_col(is_renting) | ~_col(is_returning)
    return (F.when(offline, F.lit(OFFLINE))
            .when(_col(bikes) <= low_bike_threshold, F.lit(LOW_BIKES))
            .when(_col(docks) <= low_dock_threshold, F.lit(LOW_DOCKS))
            .otherwise(F.lit(HEALTHY)))


def severity(status: Column | str) -> Column:
    """Queue order of a health class: offline 1, low_bikes 2, anything else 3."""
    s = _col(status)
    return F.when(s == OFFLINE, 1).when(s == LOW_BIKES, 2).otherwise(3)


def fill_ratio(bikes: Column | str, capacity: Column | str) -> Column:
    """Bikes over capacity when capacity is positive, else NULL; not capped."""
    cap = _col(capacity)
    return F.when(cap > 0, _col(bikes).cast("double") / cap)


def round_half_up(x: Column | str, places: int) -> Column:
    """Round a non-negative double to ``places`` decimals, halves up.

    Computed as floor(x * 10^n + 0.5) / 10^n so that values such as 23/40
    round the same way on every engine.
    """
    scale = float(10 ** places)
    return F.floor(_col(x) * scale + 0.5) / scale


def round_half_away(x: Column | str, places: int) -> Column:
    """Round a double to ``places`` decimals, halves away from zero."""
    scale = float(10 ** places)
    v = _col(x)
    return F.signum(v) * F.floor(F.abs(v) * scale + 0.5) / scale


def share(numerator: Column, denominator: Column) -> Column:
    """Double ratio that is NULL instead of failing when the denominator is 0."""
    return F.try_divide(numerator.cast("double"), denominator.cast("double"))


def in_service_area(lat: Column | str, lon: Column | str, bounds=SERVICE_AREA) -> Column:
    lat_lo, lat_hi, lon_lo, lon_hi = bounds
    return _col(lat).between(lat_lo, lat_hi) & _col(lon).between(lon_lo, lon_hi)


def utc_date(ts: Column | str) -> Column:
    """Calendar date of an instant in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(_col(ts)) / MICROS_PER_DAY).cast("int"))


def utc_hour(ts: Column | str) -> Column:
    """Hour of day 0 to 23 of an instant in UTC."""
    return F.pmod(F.floor(F.unix_micros(_col(ts)) / MICROS_PER_HOUR), 24).cast("int")


def utc_hour_start(ts: Column | str) -> Column:
    """The instant at the start of the UTC hour holding ``ts``."""
    return F.timestamp_micros(F.floor(F.unix_micros(_col(ts)) / MICROS_PER_HOUR) * MICROS_PER_HOUR)


def seconds_between(later: Column | str, earlier: Column | str) -> Column:
    """later - earlier in seconds as a double, microseconds kept."""
    return (F.unix_micros(_col(later)) - F.unix_micros(_col(earlier))).cast("double") / MICROS_PER_SECOND


def epoch_seconds_to_timestamp(c: Column | str) -> Column:
    """Epoch seconds, whole or fractional, to a UTC instant to the microsecond.

    Values beyond the years 1 to 9999, such as a time given in milliseconds, are NULL.
    """
    seconds = _col(c).cast("double")
    return F.when(seconds.between(MIN_EPOCH_SECONDS, MAX_EPOCH_SECONDS), F.timestamp_micros(F.round(seconds * MICROS_PER_SECOND).try_cast("long")))


def run_id_from_time(ts: Column | str) -> Column:
    """Run id of a capture time, to the second, such as 20260908T134717Z."""
    utc_wall_clock = F.convert_timezone(F.current_timezone(), F.lit("UTC"),
                                        _col(ts).cast("timestamp_ntz"))
    return F.date_format(utc_wall_clock, "yyyyMMdd'T'HHmmss'Z'")
