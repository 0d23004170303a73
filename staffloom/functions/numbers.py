"""Exact arithmetic on monetary amounts and counts."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def exact_mean(total: Column | str, count: Column | str) -> Column:
    """A total of ``decimal(10,2)`` amounts over their number, to 20 places; null if there are none.

    ``F.avg`` is already rounded to six places, so rounding it to cents can miss by a cent in a group of
    some thousand rows. Twenty places keep rounding and comparisons exact up to 10^17 rows.
    """
    amount = (F.col(total) if isinstance(total, str) else total).cast("decimal(20,2)")
    return F.try_divide(amount, count).cast("decimal(30,20)")


def mean_amount(amount: Column | str) -> Column:
    """Return an aggregate expression for the exact mean of the non-null amounts."""
    return exact_mean(F.sum(amount), F.count(amount))


def truncated_mean(total: Column, count: Column) -> Column:
    """Divide a sum of integers by their count, truncating toward zero; null if the count is zero."""
    return F.call_function("div", total, F.nullif(count, F.lit(0)))


def round_to_cents(amount: Column, precision: int = 10) -> Column:
    """Round ``amount`` half away from zero and cast it to ``decimal(precision,2)``."""
    return F.round(amount, 2).cast(f"decimal({precision},2)")


def coalesce_zero(value: Column | str, data_type: str = "bigint") -> Column:
    """Replace null with 0 and cast to ``data_type``."""
    return F.zeroifnull(value).cast(data_type)


def draw(num_buckets: int, *seeds: Column) -> Column:
    """Hash ``seeds`` to a uniform integer from 0 to ``num_buckets - 1``. Deterministic across retries."""
    return F.pmod(F.xxhash64(*seeds), F.lit(num_buckets)).cast("int")


def choose(position: Column, values: Sequence[object]) -> Column:
    """Return the value at the 1-based ``position``, or null if it is out of range."""
    return F.get(F.lit(list(values)), position - 1)
