"""Date utilities. All calculations use UTC, regardless of the session time zone."""

from datetime import UTC, date, datetime, time

from pyspark.sql import Column
from pyspark.sql.functions import expr, regexp_extract

MONTH_NAMES = (
    "January February March April May June July August September October November December"
).split()

# Matches a yyyy-MM-dd date. Year 0 is invalid.
ISO_DATE = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"

_MILLIS_PER_DAY = 86_400_000


def as_utc(dt: date) -> datetime:
    """Convert to a UTC datetime. Dates map to midnight; naive datetimes are treated as UTC."""
    if not isinstance(dt, datetime):
        return datetime.combine(dt, time(), UTC)
    return dt.replace(tzinfo=UTC) if dt.tzinfo is None else dt.astimezone(UTC)


def epoch_seconds(dt: date) -> int:
    """Return the Unix timestamp in whole seconds, the unit used for license expiry."""
    return int(as_utc(dt).timestamp())


def month_start(dt: date, offset: int = 0) -> date:
    """Return the first day of the month ``offset`` months from ``dt``."""
    utc_dt = as_utc(dt)
    year, month = divmod(utc_dt.year * 12 + utc_dt.month - 1 + offset, 12)
    return date(year, month + 1, 1)


def previous_month(as_of: date) -> date:
    """Return the first day of the previous month, the reporting month for a run at ``as_of``."""
    return month_start(as_of, -1)


def month_range(first: date, last: date) -> list[date]:
    """Return the first day of each month from ``first`` to ``last``, inclusive."""
    num_months = (last.year - first.year) * 12 + last.month - first.month + 1
    if num_months < 1:
        raise ValueError(
            f"the last month, {last:%Y-%m}, is before the first, {first:%Y-%m}"
        )
    return [month_start(first, offset) for offset in range(num_months)]


def utc_date(epoch_millis: str) -> Column:
    """Convert a column of epoch milliseconds to a UTC date."""
    midnight_millis = f"{epoch_millis} - pmod({epoch_millis}, {_MILLIS_PER_DAY})"
    return expr(f"date_from_unix_date(int(({midnight_millis}) div {_MILLIS_PER_DAY}))")


def extract_date(text: str, pattern: str = rf"\A({ISO_DATE})\z") -> Column:
    """Extract the yyyy-MM-dd date captured by ``pattern``. Return null if missing or invalid."""
    return regexp_extract(text, pattern, 1).try_cast("date")
