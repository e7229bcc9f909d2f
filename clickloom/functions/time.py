"""Time fields of a UTC ``TIMESTAMP_NTZ`` column, all independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    dayofmonth,
    expr,
    lit,
    make_dt_interval,
    minute,
    pmod,
    weekday,
    when,
)

SECONDS_PER_DAY = 86_400

# Hours of the day that the test period covers fully (peak) or only partially (off-peak).
PEAK_TEST_HOURS = (4, 5, 9, 10, 13, 14)
OFF_PEAK_TEST_HOURS = (6, 11, 15)


def epoch_seconds(time: Column) -> Column:
    """Return the whole seconds since 1970-01-01 00:00:00."""
    return (time - expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")).cast("long")


def period_start(time: Column, period_seconds: int) -> Column:
    """Truncate a whole-second timestamp to the start of its period, such as a minute."""
    return time - make_dt_interval(secs=pmod(epoch_seconds(time), lit(period_seconds)))


def hour_band(hour: Column) -> Column:
    """Return 1 for the test period's peak hours, 2 for its off-peak hours and 3 otherwise."""
    is_peak = hour.isin(*PEAK_TEST_HOURS)
    is_off_peak = hour.isin(*OFF_PEAK_TEST_HOURS)
    return when(is_peak, 1).when(is_off_peak, 2).otherwise(3)


def time_fields(time: Column) -> dict[str, Column]:
    """Return the time fields used for grouping and ordering.

    ``day`` is the day of the month, and ``wday`` is 0 for Monday.
    """
    return {
        "epoch_seconds": epoch_seconds(time),
        "day": dayofmonth(time),
        "hour": F.hour(time),
        "minute": minute(time),
        "wday": weekday(time),
        "band": hour_band(F.hour(time)),
    }
