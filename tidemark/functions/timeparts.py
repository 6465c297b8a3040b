"""Time expressions computed from epoch numbers.

They do arithmetic on epoch values instead of formatting in the session time
zone, so results do not change with ``spark.sql.session.timeZone``.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

MS_PER_MINUTE = 60_000
MS_PER_HOUR = 3_600_000
MS_PER_DAY = 86_400_000
#: Days from 1970-01-01 to 0001-01-01 and to 9999-12-31.
_FIRST_DAY, _LAST_DAY = -719_162, 2_932_896


def _epoch_date() -> Column:
    return F.lit("1970-01-01").cast("date")


def truncate_ms(epoch_ms: Column, step_ms: int) -> Column:
    """Round an epoch-ms value down to a multiple of ``step_ms`` (also for negatives)."""
    return F.floor(epoch_ms / F.lit(step_ms)).cast("bigint") * F.lit(step_ms)


def local_date(epoch_ms: Column, offset_minutes: int) -> Column:
    """Calendar date of an instant at a fixed UTC offset; null outside the years 1 to 9999."""
    near = F.when(epoch_ms.between(-(10**15), 10**15), epoch_ms)
    days = F.floor((near + F.lit(offset_minutes * MS_PER_MINUTE)) / F.lit(MS_PER_DAY))
    return F.when(days.between(_FIRST_DAY, _LAST_DAY), F.date_add(_epoch_date(), days.cast("int")))


def seconds_to_month(epoch_seconds: Column) -> Column:
    """UTC calendar month of an epoch-seconds value, written 'yyyy-MM'."""
    day = F.date_add(_epoch_date(), F.floor(epoch_seconds / F.lit(86_400)).cast("int"))
    return F.date_format(day, "yyyy-MM")


def parse_offset(offset: str) -> int:
    """'+08:00' or '-0800' as minutes east of UTC."""
    text = offset.replace(":", "")
    sign = -1 if text.startswith("-") else 1
    digits = text.lstrip("+-")
    return sign * (int(digits[:2]) * 60 + int(digits[2:4] or 0))


def local_midnight_ms(day: _dt.date, offset_minutes: int) -> int:
    """Epoch ms of midnight starting ``day`` at a fixed UTC offset."""
    zone = _dt.timezone(_dt.timedelta(minutes=offset_minutes))
    return int(_dt.datetime(day.year, day.month, day.day, tzinfo=zone).timestamp() * 1000)


def add_months(day: _dt.date, months: int) -> _dt.date:
    """Calendar month arithmetic, clamping the day to the month's length."""
    index = day.year * 12 + (day.month - 1) + months
    year, month = divmod(index, 12)
    month += 1
    next_first = _dt.date(year + (month == 12), month % 12 + 1, 1)
    last_day = (next_first - _dt.timedelta(days=1)).day
    return _dt.date(year, month, min(day.day, last_day))


def trailing_bounds(as_of: _dt.date, offset: str) -> list[tuple[str, int, int]]:
    """(period, start_ms, end_ms) for the last 7 days, 1 month and 3 months before
    local midnight of ``as_of``.  These are parameters of a query, computed once."""
    minutes = parse_offset(offset)
    end_ms = local_midnight_ms(as_of, minutes)
    starts = {
        "7d": as_of - _dt.timedelta(days=7),
        "1m": add_months(as_of, -1),
        "3m": add_months(as_of, -3),
    }
    return [(name, local_midnight_ms(start, minutes), end_ms) for name, start in starts.items()]
