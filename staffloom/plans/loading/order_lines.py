"""Primary and foreign key enforcement for the order lines extract, which has no key constraints."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staffloom.operators.rules import ForeignKey, Unique, required
from staffloom.operators.validation import require_valid, with_broken_rules
from staffloom.sources.scratch import stored
from staffloom.sources.warehouse import Release, Warehouse

LINE_KEY = ("order_id", "version", "product_id")

# Order matters: a line that violates several rules is quarantined under the first.
LINE_RULES = (
    required("null_key", *LINE_KEY),
    ForeignKey("orphan", "customer_orders", {"order_id": "order_id"}),
    Unique("conflict", LINE_KEY),
)


def order_lines_add_key(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Enforce a primary key (order, version, product) on the order lines, and a foreign key to their order.

    Exact duplicates are collapsed. A line goes to ``order_items_quarantined`` if it has a 'null_key', is an
    'orphan', or is in 'conflict' with a different line that has the same key. The 'kept' lines are published as
    ``order_items`` after both constraints are validated. Returns ``order_line_outcomes``: every distinct line
    with its row count and outcome.

    A newer extract is validated in full, since a new line can conflict with a kept one, and overwrites both tables.
    On the published table, the job only appends to the quarantine. Each line thus appears once across all input files.
    """
    warehouse = Warehouse(spark, input_dir, output_dir)
    return warehouse.publish_once(
        "order_lines_add_key", _add_keys, ["order_items"]
    ).read("order_line_outcomes")


def _add_keys(release: Release) -> None:
    release.take_newer_extract("order_items")
    if not release.has("order_items"):
        release.drop("order_items_quarantined")
    items = release.read("order_items")
    distinct_lines = items.groupBy(*items.columns).agg(F.count("*").alias("row_count"))
    checked = with_broken_rules(
        stored(distinct_lines), LINE_RULES, LINE_KEY, release.read
    )
    violations = (
        F.when(F.col("broken_rules").contains(rule.name), rule.name)
        for rule in LINE_RULES
    )
    outcome = F.coalesce(*violations, F.lit("kept")).alias("outcome")
    release.write(
        {"order_line_outcomes": checked.select(*distinct_lines.columns, outcome)}
    )

    outcomes = release.read("order_line_outcomes")
    is_valid = F.col("outcome") == "kept"
    valid = outcomes.filter(is_valid).select(*items.columns)
    quarantined = outcomes.filter(~is_valid)
    release.write(
        {"order_items": valid}, append={"order_items_quarantined": quarantined}
    )
    require_valid(release.read("order_items"), LINE_RULES, LINE_KEY, release.read)
