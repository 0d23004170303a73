"""Table copies optimized for lookups on secondary keys. Each run fully rebuilds its copy."""

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staffloom.functions.text import normalize_keys, normalize_text
from staffloom.operators.joins import lookup_join, union_all
from staffloom.operators.layout import (
    bloom_filter_options,
    choose_bucket_count,
    cluster_by_range,
    repartition_for_write,
)
from staffloom.operators.skew import split_hot_groups
from staffloom.operators.z_order import cluster_by_z_order
from staffloom.sources.scratch import stored
from staffloom.sources.warehouse import (
    WriteSpec,
    Release,
    Snapshot,
    Warehouse,
    read_table,
)

# Maximum number of lookup values to push down to the scan as an IN filter. Larger sets use a join.
MAX_LISTED_VALUES = 200

ORDER_LOOKUPS = {
    "year": "order_date >= DATE '2024-01-01' AND order_date < DATE '2025-01-01'",
    "small": "amount <= 100",
    "year_large": "order_date >= DATE '2024-01-01' AND order_date < DATE '2025-01-01' AND amount > 100",
}

_LOOKUP_KEY = "lookup_key"
_ORDERS_COPY = "orders_by_two_keys"


@dataclass(frozen=True)
class LookupCopy:
    """A table copy, stored as ``name``, that is optimized for point lookups on ``column``.

    The normalized value is stored as ``lookup_key``. Bucket pruning limits a lookup to one bucket, a Bloom filter
    skips row groups without the key, and sorting narrows the read to a page or two. Rows with hot keys are stored,
    sorted, in ``<name>_overflow`` to avoid bucket skew.
    """

    name: str
    column: str

    def write(self, release: Release, rows: DataFrame) -> None:
        """Write ``rows`` to the bucketed table, routing hot keys to the overflow table."""
        regular_rows, hot_rows = split_hot_groups(self.keyed(rows), [_LOOKUP_KEY])
        num_buckets = choose_bucket_count(rows)
        options = bloom_filter_options(_LOOKUP_KEY, rows.count() // num_buckets)
        spec = WriteSpec(
            repartition_for_write(regular_rows, _LOOKUP_KEY, num_buckets),
            buckets=(num_buckets, _LOOKUP_KEY),
            options=options,
        )
        release.drop(self._overflow)
        overflow = (
            {}
            if hot_rows is None
            else {
                self._overflow: cluster_by_range(
                    hot_rows, [_LOOKUP_KEY, F.xxhash64(*rows.columns)]
                )
            }
        )
        release.write({self.name: spec, **overflow})

    def keyed(self, rows: DataFrame) -> DataFrame:
        """Add ``lookup_key``, the normalized value of ``column``."""
        return rows.withColumn(_LOOKUP_KEY, *normalize_keys(rows, [self.column]))

    def find(self, state: Snapshot, values: Iterable[object]) -> DataFrame:
        """Return the rows that match any of ``values``. Nulls never match."""
        keys = [
            normalize_text(F.lit(value)) if isinstance(value, str) else value
            for value in values
        ]
        return self._with_keys(state, keys).drop(_LOOKUP_KEY)

    def join(self, state: Snapshot, keys_df: DataFrame) -> DataFrame:
        """Inner join the copy to ``keys_df`` on ``lookup_key``, which must be unique in ``keys_df``.

        Regardless of the number of keys, the bucketed table is never shuffled; only the overflow table may be.
        """
        keys_df = stored(keys_df)
        if (
            len(keys := keys_df.select(_LOOKUP_KEY).take(MAX_LISTED_VALUES + 1))
            <= MAX_LISTED_VALUES
        ):
            return (
                self._with_keys(state, [key for (key,) in keys])
                .join(F.broadcast(keys_df), _LOOKUP_KEY)
                .drop(_LOOKUP_KEY)
            )
        matches = [state.read(self.name).join(keys_df, _LOOKUP_KEY)]
        if state.has(self._overflow):
            matches.append(
                lookup_join(state.read(self._overflow), keys_df, _LOOKUP_KEY, "inner")
            )
        return union_all(matches).drop(_LOOKUP_KEY)

    @property
    def _overflow(self) -> str:
        return f"{self.name}_overflow"

    def _with_keys(self, state: Snapshot, keys: Sequence[object]) -> DataFrame:
        parts = map(state.read, [self.name, *filter(state.has, [self._overflow])])
        return union_all(parts).filter(
            F.col(_LOOKUP_KEY).isin([key for key in keys if key is not None])
        )


EMPLOYEES_BY_EMAIL = LookupCopy("employees_by_email", "email")


def email_lookup(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    addresses: Sequence[str] = (),
) -> DataFrame:
    """Return existing employees whose email appears in a hire request, using the ``employees_by_email`` copy.

    Each row includes the matching request count and lowest request ID. If ``addresses`` is given, the job is
    read-only: it looks them up in the existing copy in ``input_dir`` and returns the full employee records.
    """
    if addresses:
        return EMPLOYEES_BY_EMAIL.find(Snapshot.of(spark, input_dir), addresses)
    warehouse = Warehouse(spark, input_dir, output_dir)
    state = warehouse.publish(
        EMPLOYEES_BY_EMAIL.write, rows=warehouse.read("employees")
    )
    requests_by_email = (
        EMPLOYEES_BY_EMAIL.keyed(warehouse.read("hire_requests").dropna(subset="email"))
        .groupBy(_LOOKUP_KEY)
        .agg(
            F.count("*").alias("request_count"),
            F.min("request_id").alias("first_request_id"),
        )
    )
    matches = EMPLOYEES_BY_EMAIL.join(state, requests_by_email)
    return matches.select(
        "emp_id",
        "email",
        "first_name",
        "last_name",
        "dept_id",
        "request_count",
        "first_request_id",
    )


def orders_two_key_lookup(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    keys: Sequence[str] = ("order_date", "amount"),
    lookups: Mapping[str, str] = ORDER_LOOKUPS,
) -> DataFrame:
    """Publish ``orders_by_two_keys``, Z-ordered by ``keys`` so that range filters on either key can skip data.

    ``lookups`` maps names to SQL range predicates. Returns the matching orders, labeled with each lookup's name.
    """
    if not lookups:
        raise ValueError("Give at least one lookup")
    warehouse = Warehouse(spark, input_dir, output_dir)
    z_order_spec = WriteSpec(
        cluster_by_z_order(warehouse.read("customer_orders"), keys, "tile"),
        partition_by=["tile"],
    )
    orders = (
        warehouse.publish_tables(**{_ORDERS_COPY: z_order_spec})
        .read(_ORDERS_COPY)
        .drop("tile")
    )
    return union_all(
        orders.filter(lookups[name]).select(F.lit(name).alias("lookup_name"), "*")
        for name in lookups
    )


def lookup_orders(spark: SparkSession, folder: str, ranges: str) -> DataFrame:
    """Return orders matching the SQL predicate ``ranges`` from the Z-ordered copy in ``folder``."""
    return read_table(spark, folder, _ORDERS_COPY).drop("tile").filter(ranges)
