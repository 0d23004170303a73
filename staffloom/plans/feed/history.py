"""Employee salary and status history as a type 2 slowly changing dimension (SCD2)."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staffloom.functions.text import normalize_text
from staffloom.operators import windows
from staffloom.operators.changes import DELETE, deduplicate_deliveries
from staffloom.plans.bookkeeping import STAMP_COLUMNS, employee_feed_log
from staffloom.sources.scratch import stored
from staffloom.sources.warehouse import Release, Warehouse


def salary_history(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish and return ``salary_periods``: one row per employee and contiguous period of the same salary and status.

    History starts from the initial employee snapshot and replays, in commit order, all changes accumulated in
    ``salary_changes``. ``valid_from`` and ``changed_by`` are null for periods from the initial snapshot, and
    ``valid_to`` is null for current periods. Statuses are normalized before comparison. A delete followed by a
    reinsert always starts a new period.
    """
    return (
        Warehouse(spark, input_dir, output_dir)
        .publish(_write_salary_history)
        .read("salary_periods")
    )


def _write_salary_history(release: Release) -> None:
    log = employee_feed_log(release.delivered("employee_changes"), ["salary", "status"])
    changes = log.select(
        "emp_id", "new.*", (F.col("op") != DELETE).alias("employed"), *STAMP_COLUMNS
    )
    new_changes = deduplicate_deliveries(
        changes, "change_id", release.published("salary_changes")
    )
    if not release.has("salary_changes"):
        # Initial snapshot rows have a null change_id, so they sort before all changes.
        seed = release.last_delivered("employees").select(
            "emp_id", "salary", "status", F.lit(True).alias("employed")
        )
        new_changes = new_changes.unionByName(seed, allowMissingColumns=True)
    release.write(append={"salary_changes": new_changes})
    state = F.when(
        F.col("employed"), F.struct("salary", normalize_text("status").alias("status"))
    )
    events = release.read("salary_changes").withColumn("state", state)

    window_args = (["emp_id"], ["change_id"], [])
    with_previous = windows.with_windows(
        events, *window_args, previous=windows.lag("state")
    )
    transitions = stored(
        with_previous.filter(~F.col("state").eqNullSafe(F.col("previous"))).drop(
            "state", "previous"
        )
    )
    periods = windows.with_windows(
        transitions,
        *window_args,
        valid_to=windows.lead("changed_at"),
        earlier=windows.count_before(F.col("employed"))
    )
    period_no = (F.col("earlier") + 1).alias("period_no")
    valid_from = F.col("changed_at").alias("valid_from")
    history = periods.filter("employed").select(
        "emp_id", period_no, "salary", "status", valid_from, "valid_to", "changed_by"
    )
    release.write({"salary_periods": history})
