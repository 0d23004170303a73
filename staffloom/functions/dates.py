"""Calendar arithmetic and strict date parsing."""

from collections.abc import Iterable
from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

# Half-open date range [start, end); None means unbounded.
Period = tuple[date | None, date | None]

_ISO_DATE_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def calendar_years_between(start_date: Column | str, as_of: date) -> Column:
    """Count the year boundaries crossed since ``start_date``, so 31 December to 1 January is one year."""
    return as_of.year - F.year(start_date)


def in_year(date_col: Column, year: int) -> Column:
    """Check whether a date falls in ``year``, using a range filter to allow Parquet predicate pushdown."""
    return date_col.between(date(year, 1, 1), date(year, 12, 31))


def parse_iso_date(text: Column) -> Column:
    """Parse ``text`` strictly as ``yyyy-MM-dd``, returning null for other formats and invalid dates."""
    return F.when(text.rlike(_ISO_DATE_PATTERN), text.try_cast("date"))


def timestamp_ntz_literal(value: Column | date) -> Column:
    """Cast a date or datetime to ``timestamp_ntz``, avoiding ``F.lit``'s Python-to-session time zone conversion."""
    return F.lit(value.isoformat() if isinstance(value, date) else value).cast(
        "timestamp_ntz"
    )


def split_into_periods(cutoffs: Iterable[date]) -> list[Period]:
    """Return contiguous periods split at each of ``cutoffs``. The first and last are unbounded."""
    boundaries = sorted(set(cutoffs))
    return list(zip([None, *boundaries], [*boundaries, None], strict=True))


def in_period(column: str, period: Period) -> Column:
    """Check whether ``column`` falls in ``period``. Null is treated as later than any timestamp."""
    start, end = period
    start_filter = (
        F.lit(True)
        if start is None
        else (F.col(column) >= timestamp_ntz_literal(start)) | F.isnull(column)
    )
    return (
        start_filter
        if end is None
        else start_filter & (F.col(column) < timestamp_ntz_literal(end))
    )
