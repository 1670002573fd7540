"""Date and timestamp expressions that are independent of the session time zone.

Several Spark functions (``to_timestamp``, ``date_trunc``, ``date_format``) convert through the
session time zone, which shifts times such as 02:30 in a DST gap. These helpers avoid that shift.
"""

from datetime import datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

# Day-first formats such as "5. 3. 1980" and "5. 3. 2024 9:07".
_DAY_PATTERN = r"([0-9]{1,2})\.\s+([0-9]{1,2})\.\s+((?!0000)[0-9]{4})"
_CLOCK_PATTERN = r"([0-9]{1,2}):([0-9]{1,2})"
_DATE_PATTERN = rf"(?U)\A{_DAY_PATTERN}\z"
_TIMESTAMP_PATTERN = rf"(?U)\A{_DAY_PATTERN}\s+{_CLOCK_PATTERN}\z"

_EPOCH = datetime(1970, 1, 1)


def _reformat_if_matches(text: Column, pattern: str, replacement: str) -> Column:
    return F.when(text.rlike(pattern), F.regexp_replace(text, pattern, replacement))


def parse_date(text: Column) -> Column:
    """Parse a date like ``5. 3. 1980``, returning null if invalid."""
    return _reformat_if_matches(text, _DATE_PATTERN, "$3-$2-$1").try_cast("date")


def parse_time(text: Column) -> Column:
    """Parse a timestamp like ``5. 3. 2024 9:07``, returning null if invalid."""
    return _reformat_if_matches(text, _TIMESTAMP_PATTERN, "$3-$2-$1 $4:$5:00").try_cast(
        "timestamp_ntz"
    )


def format_date(date: Column) -> Column:
    """Format a date like ``5. 3. 1980``."""
    formatted = F.format_string(
        "%d. %d. %04d", F.dayofmonth(date), F.month(date), F.year(date)
    )
    return F.when(date.isNotNull(), formatted)


def time_text(time: Column) -> Column:
    """Format a timestamp like ``5. 3. 2024 9:07``."""
    return F.concat(
        format_date(time), F.format_string(" %d:%02d", F.hour(time), F.minute(time))
    )


def timestamp_ntz_literal(value: datetime) -> Column:
    """Create a ``timestamp_ntz`` literal."""
    return F.lit(value.isoformat()).cast("timestamp_ntz")


def day_of(time: Column | str) -> Column:
    """Return the date part of a timestamp."""
    return F.to_date(time)


def month_of(time: Column | str) -> Column:
    """Return the first day of the calendar month."""
    return F.trunc(day_of(time), "month")


def quarter_of(time: Column | str) -> Column:
    """Return the first day of the calendar quarter."""
    return F.trunc(day_of(time), "quarter")


def hour_of(time: Column | str) -> Column:
    """Truncate a timestamp to the hour."""
    return day_of(time).cast("timestamp_ntz") + F.make_dt_interval(hours=F.hour(time))


def format_month(time: Column | str) -> Column:
    """Format the calendar month like ``2024-03``."""
    return F.date_format(month_of(time), "yyyy-MM")


def _epoch_seconds(time: Column) -> Column:
    return (time - timestamp_ntz_literal(_EPOCH)).cast("decimal(20, 6)")


def time_cell(time: Column, bucket_size: timedelta) -> Column:
    """Return the index of the fixed-width, epoch-aligned bucket that contains ``time``."""
    return F.floor(_epoch_seconds(time) / int(bucket_size.total_seconds())).cast(
        "bigint"
    )


def ntz_to_instant(time: Column) -> Column:
    """Interpret a ``timestamp_ntz`` as UTC for use in watermarks, which accept only instants."""
    return F.timestamp_seconds(_epoch_seconds(time))


def instant_to_utc_ntz(instant: Column) -> Column:
    """Convert ``instant`` to a ``timestamp_ntz`` in UTC."""
    return timestamp_ntz_literal(_EPOCH) + F.expr(
        "INTERVAL '0.000001' SECOND"
    ) * F.unix_micros(instant)


def month_and_day(date: Column) -> Column:
    """Encode the month and day as an integer, such as 229 for 29 February."""
    return F.month(date) * 100 + F.dayofmonth(date)


def age_years(birth_date: Column, as_of: Column) -> Column:
    """Return age in full years. In non-leap years, a 29 February birthday falls on 1 March."""
    is_before_birthday = month_and_day(as_of) < month_and_day(birth_date)
    return F.year(as_of) - F.year(birth_date) - is_before_birthday.cast("int")
