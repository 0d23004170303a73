"""Streaming validation of hire requests."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staffloom.operators.changes import exclude_seen_ids
from staffloom.operators.validation import with_broken_rules
from staffloom.plans.loading.hires import (
    SCREENING_RULES,
    restore_raw_requests,
    with_hire_defaults,
)
from staffloom.sources.extracts import stream_extract
from staffloom.sources.scratch import stored
from staffloom.sources.warehouse import Release, Snapshot, Warehouse
from staffloom.streaming.runner import run_stream


def stream_hire_screening(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    every: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Validate each incoming hire request independently against the existing employees and departments.

    Valid requests are appended to ``hires_screened`` with defaults applied. Invalid requests are appended to
    ``hires_quarantined`` in raw form, with their ``broken_rules``. Returns the validation results from both tables.
    """
    warehouse = Warehouse(spark, input_dir, output_dir)
    requests = with_hire_defaults(
        stream_extract(spark, input_dir, "hire_requests", files_per_batch)
    )
    run_stream(warehouse, requests, _screen_requests, "hires_screened", every)
    return _read_screening_results(warehouse)


def _read_screening_results(snapshot: Snapshot) -> DataFrame:
    accepted_df = snapshot.read("hires_screened").select(
        "request_id", F.lit("").alias("broken_rules")
    )
    rejected_df = snapshot.read("hires_quarantined").select(
        "request_id", "broken_rules"
    )
    return accepted_df.union(rejected_df).withColumn(
        "accepted", F.col("broken_rules") == ""
    )


def _screen_requests(release: Release, requests: DataFrame) -> None:
    if release.has("hires_screened"):
        requests = exclude_seen_ids(
            requests, "request_id", _read_screening_results(release)
        )
    checked = stored(
        with_broken_rules(requests, SCREENING_RULES, ["request_id"], release.read)
    )
    is_valid = F.col("broken_rules") == ""
    screened = checked.filter(is_valid).drop("broken_rules")
    quarantined = restore_raw_requests(checked.filter(~is_valid))
    release.write(append={"hires_screened": screened, "hires_quarantined": quarantined})
