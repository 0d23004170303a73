"""Project date range overlaps. Start and end dates are inclusive, and by default both must be non-null to match."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staffloom.operators.joins import lookup_join
from staffloom.operators.overlaps import overlap_join
from staffloom.operators.ranges import overlapping_pairs, with_overlap_counts
from staffloom.sources.warehouse import read_table, read_tables


def double_booked_staff(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return pairs of overlapping projects assigned to the same employee, with the overlap in days."""
    assignments, projects = read_tables(spark, input_dir, "emp_projects", "projects")
    bookings = lookup_join(
        assignments,
        projects.select("project_id", "start_date", "end_date"),
        "project_id",
        "inner",
    )
    pairs = overlapping_pairs(
        bookings, ["emp_id"], "project_id", "start_date", "end_date"
    )
    return pairs.withColumn(
        "overlap_days", F.datediff("overlap_end", "overlap_start") + 1
    )


def project_overlap_counts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count the other projects overlapping each project's date range, company-wide and within its department."""
    projects = read_table(spark, input_dir, "projects")
    counts = with_overlap_counts(
        projects,
        "start_date",
        "end_date",
        company_overlaps=[],
        dept_overlaps=["dept_id"],
    )
    return counts.select("project_id", "company_overlaps", "dept_overlaps")


def project_promotion_overlaps(
    spark: SparkSession, input_dir: str, *, open_ended: bool = False
) -> DataFrame:
    """Join projects to promotions on overlapping date ranges, with the overlap in days.

    With ``open_ended``, a null end date means ongoing. If both are ongoing, the overlap's end and days are null.
    """
    projects, promotions = read_tables(spark, input_dir, "projects", "promotions")
    date_cols = ("start_date", "end_date")
    pairs = overlap_join(
        projects.select("project_id", "project_name", *date_cols),
        promotions,
        *date_cols,
        open_ended=open_ended
    )
    days = (F.datediff("overlap_end", "overlap_start") + 1).alias("overlap_days")
    return pairs.select(
        "project_id",
        "promo_id",
        "project_name",
        "promo_name",
        "overlap_start",
        "overlap_end",
        days,
    )
