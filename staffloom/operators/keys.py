"""Consecutive surrogate keys."""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staffloom.functions.numbers import coalesce_zero
from staffloom.operators.ordering import Order, assign_row_numbers
from staffloom.operators.rules import NotExistsIn, Unique
from staffloom.operators.validation import with_broken_rules


class KeyAllocation(NamedTuple):
    """Rows with their new keys, the counter afterwards, and the first and last key, None without rows."""

    rows: DataFrame
    counter: "KeyCounter"
    first_key: int | None
    last_key: int | None


@dataclass(frozen=True)
class KeyCounter:
    """The state of a key sequence. Keep it: the highest stored key forgets those that were deleted."""

    seed: int = 1
    step: int = 1
    last: int | None = None

    def __post_init__(self):
        if self.step == 0:
            raise ValueError("The step of a key counter cannot be 0")

    @property
    def next(self) -> int:
        """The key that will be given out next."""
        return self.seed if self.last is None else self.last + self.step

    def beyond(self, table: DataFrame, key: str) -> "KeyCounter":
        """The counter moved past every ``key`` in ``table``. It never moves back."""
        in_table, of_both = (F.max, max) if self.step > 0 else (F.min, min)
        marks = [
            mark
            for mark in (self.last, table.agg(in_table(key)).first()[0])
            if mark is not None
        ]
        return replace(self, last=of_both(marks, default=None))

    def draw(self, rows: DataFrame, order: Order, name: str) -> KeyAllocation:
        """Give ``rows`` the next keys in ``order``, in the new column ``name``."""
        return self._after(*assign_row_numbers(rows, order, name, self.next, self.step))

    def draw_alongside(
        self, rows: DataFrame, other: KeyAllocation, other_key: str, name: str
    ) -> KeyAllocation:
        """Like ``draw``, but without a sort, for ``rows`` that have each key of an ``other`` draw once."""
        first = other.first_key or 0
        step = other.counter.step
        place = F.call_function("div", F.col(other_key) - first, F.lit(step))
        count = 0 if other.last_key is None else (other.last_key - first) // step + 1
        return self._after(rows.withColumn(name, place * self.step + self.next), count)

    def _after(self, keyed: DataFrame, count: int) -> KeyAllocation:
        if not count:
            return KeyAllocation(keyed, self, None, None)
        last = self.next + (count - 1) * self.step
        return KeyAllocation(keyed, replace(self, last=last), self.next, last)


def assign_missing_keys(
    rows: DataFrame,
    row_key: Sequence[str],
    key: str,
    table: DataFrame,
    counter: KeyCounter,
) -> KeyAllocation:
    """Settle the ``key`` of rows that are to join ``table``, some of which bring their own.

    The ``outcome`` is ``clash``, with a null key, if the table or a row with a lower ``row_key`` has that
    key, and otherwise ``supplied``. The other rows get ``generated`` keys beyond all of these.
    """
    bringing = rows.filter(F.col(key).isNotNull())
    rules = [
        NotExistsIn("clash", "table", {key: key}),
        Unique("clash", [key], spare="lowest"),
    ]
    is_free = F.col("broken_rules") == ""
    supplied = (
        with_broken_rules(bringing, rules, row_key, lambda _: table)
        .withColumns(
            {
                "outcome": F.when(is_free, "supplied").otherwise("clash"),
                key: F.when(is_free, F.col(key)),
            }
        )
        .drop("broken_rules")
    )
    counter = counter.beyond(table.select(key).union(bringing.select(key)), key)
    drawn = counter.draw(rows.filter(F.col(key).isNull()).drop(key), row_key, key)
    return drawn._replace(
        rows=supplied.unionByName(drawn.rows.withColumn("outcome", F.lit("generated")))
    )


def key_usage(table: DataFrame, key: str) -> DataFrame:
    """One row on a unique integer key: its range, and how many keys and runs of keys in it are unused.

    A gap lies between any two successive keys that are not neighbours. Neighbours are counted without a
    sort, in one bitmap per block of 32 keys that also holds the first key of the next block.
    """
    block = F.shiftright(key, 5)
    offset = F.col(key).bitwiseAND(31).cast("int")
    own = F.struct(block.alias("block"), offset.alias("offset"))
    lent = F.when(
        offset == 0, F.struct((block - 1).alias("block"), F.lit(32).alias("offset"))
    )
    bits = F.bit_or(
        F.call_function("shiftleft", F.lit(1).cast("bigint"), F.col("offset"))
    )
    blocks = (
        table.select(F.col(key).alias("key"), F.inline(F.array(own, lent)))
        .dropna()
        .groupBy("block")
        .agg(
            F.count_if(F.col("offset") < 32).alias("keys"),
            F.bit_count(bits.bitwiseAND(F.shiftright(bits, 1))).alias("neighbours"),
            F.min("key").alias("lowest"),
            F.max("key").alias("highest"),
        )
    )
    count = F.sum("keys")
    first = F.min("lowest")
    last = F.max("highest")
    return blocks.agg(
        coalesce_zero(count).alias("row_count"),
        first.alias("first_key"),
        last.alias("last_key"),
        (coalesce_zero(last) + 1).alias("next_key"),
        coalesce_zero(last - count + 1 - first).alias("unused_keys"),
        coalesce_zero(count - 1 - F.sum("neighbours")).alias("gap_count"),
    )
