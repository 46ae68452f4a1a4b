"""Calendar expressions and retail demand planning factors, all independent of the session time zone."""

import math

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    dayofmonth,
    dayofweek,
    dayofyear,
    hour,
    lit,
    make_dt_interval,
    sin,
    substring_index,
    to_date,
    when,
    year,
)

# Planning factors: annual seasonality, a Friday-to-Sunday uplift, and growth per calendar year.
DAYS_PER_YEAR = 365.25
ANNUAL_AMPLITUDE = 0.35
ANNUAL_PHASE = 1.2
WEEKEND_FACTOR = 1.25
WEEKDAY_FACTOR = 0.95
YEARLY_GROWTH = 0.05

# Friday, Saturday and Sunday, where Sunday is day 1.
WEEKEND_DOWS = (6, 7, 1)

# Partition column for tables partitioned by month.
MONTH_PARTITION_COLUMN = "year_month"


def is_weekend(dow: Column) -> Column:
    """Return whether a day of the week falls on the retail weekend (Friday to Sunday)."""
    return dow.isin(*WEEKEND_DOWS)


def year_angle(date: Column) -> Column:
    """Return the day of the year as an angle in radians; 1 January is day 1."""
    return 2 * math.pi * dayofyear(date) / DAYS_PER_YEAR


def annual_factor(date: Column) -> Column:
    """Return the annual seasonality factor: planned demand relative to the yearly mean."""
    return 1 + ANNUAL_AMPLITUDE * sin(year_angle(date) + ANNUAL_PHASE)


def weekly_factor(date: Column) -> Column:
    """Return the day-of-week seasonality factor for planned demand."""
    return when(is_weekend(dayofweek(date)), WEEKEND_FACTOR).otherwise(WEEKDAY_FACTOR)


def trend_factor(date: Column, first_year: Column) -> Column:
    """Return the planned growth factor relative to ``first_year``."""
    return 1 + YEARLY_GROWTH * (year(date) - first_year)


def demand_factor(date: Column, first_year: Column) -> Column:
    """Return the product of the annual, weekly and trend factors; always positive from ``first_year`` on."""
    return annual_factor(date) * weekly_factor(date) * trend_factor(date, first_year)


def format_month(date: Column | str) -> Column:
    """Format a date as ``yyyy-MM``."""
    return substring_index(to_date(date).cast("string"), "-", 2)


def format_day(date: Column | str) -> Column:
    """Format a date or timezone-naive timestamp as ``yyyy-MM-dd``."""
    return to_date(date).cast("string")


def bit_at(position: Column) -> Column:
    """Return a single-bit mask. Aggregating with ``bit_or`` collects distinct days without a ``distinct`` step."""
    return call_function("shiftleft", lit(1), position)


def day_of_month_bit(date: Column) -> Column:
    """Encode the day of the month as a single bit in a 31-bit mask."""
    return bit_at(dayofmonth(date) - 1)


def midnight(date: Column) -> Column:
    """Return the start of the day as a ``timestamp_ntz``."""
    return date.cast("timestamp_ntz")


def hour_start(timestamp: Column) -> Column:
    """Truncate a timezone-naive timestamp to the hour. ``date_trunc`` would shift hours that fall in a DST gap."""
    return midnight(to_date(timestamp)) + make_dt_interval(hours=hour(timestamp))
