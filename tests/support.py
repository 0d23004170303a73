"""Helpers for building input folders and comparing results."""

from collections import Counter
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession

from staffloom.operators.skew import HOT_GROUP_SETTING
from staffloom.sources.literals import literal_rows
from staffloom.sources.schemas import COLUMNS

# Force large-input code paths on small tables: no auto-broadcast, no partition coalescing, low hot-group threshold.
LARGE_INPUT_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    HOT_GROUP_SETTING: "10",
}

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "string": pa.string(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}


def _arrow_type(type_name: str) -> pa.DataType:
    if type_name.startswith("decimal"):
        return pa.decimal128(
            *map(int, type_name.removeprefix("decimal(").removesuffix(")").split(","))
        )
    return _ARROW_TYPES[type_name]


def write_part(folder: Path | str, table: str, part: int, rows: list[dict]) -> None:
    """Add a Parquet part file to the extract of ``table``. Columns missing from a row are written as null."""
    schema = pa.schema(
        {name: _arrow_type(data_type) for name, data_type in COLUMNS[table].items()}
    )
    table_dir = Path(folder) / f"{table}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    # Spark ignores file names that start with an underscore, so a running stream never reads a partial file.
    pq.write_table(pa.Table.from_pylist(rows, schema), table_dir / "_incoming")
    (table_dir / "_incoming").rename(table_dir / f"part-{part}.parquet")


def write_tables(folder: Path, files: int = 1, **tables: list[dict]) -> str:
    """Write all input tables to ``folder`` and return its path. Omitted tables are written empty."""
    for table in COLUMNS:
        for part in range(files):
            write_part(folder, table, part, tables.get(table, [])[part::files])
    return str(folder)


def read_records(folder: str, table: str) -> list[dict]:
    """Read the rows of an extract without using Spark."""
    return pq.read_table(f"{folder}/{table}.parquet").to_pylist()


def normalize_text(text: str | None) -> str | None:
    """Strip trailing spaces and lowercase the text to match the staff database's collation."""
    return text and text.rstrip(" ").lower()


def create_df(spark: SparkSession, schema: str, *rows: tuple) -> DataFrame:
    """Create a DataFrame from the given rows."""
    return literal_rows(spark, rows, schema)


def collect_multiset(df: DataFrame, *columns: str) -> Counter:
    """Collect rows into a Counter of tuples, selecting only ``columns`` if given."""
    return Counter(map(tuple, (df.select(*columns) if columns else df).collect()))


def run_sql(folder: str, query: str) -> pa.Table:
    """Run ``query`` in DuckDB against the extracts in ``folder``."""
    with duckdb.connect() as conn:
        for table in COLUMNS:
            path = Path(folder) / f"{table}.parquet"
            conn.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(table)
        return pa.table(conn.sql(query))


def assert_matches_sql(result_df: DataFrame, folder: str, query: str) -> None:
    """Assert that column names, types and rows match the query result. Ignore row order; compare doubles approximately."""
    expected, actual = run_sql(folder, query), result_df.toArrow()
    assert [(field.name, field.type) for field in actual.schema] == [
        (field.name, field.type) for field in expected.schema
    ]
    double_columns = [
        field.name for field in expected.schema if field.type == pa.float64()
    ]
    sort_keys = [
        (name, "ascending")
        for name in expected.column_names
        if name not in double_columns
    ]
    expected, actual = expected.sort_by(sort_keys), actual.sort_by(sort_keys)
    assert (
        actual.drop_columns(double_columns).to_pylist()
        == expected.drop_columns(double_columns).to_pylist()
    )
    for name in double_columns:
        assert actual[name].to_numpy() == pytest.approx(
            expected[name].to_numpy(), rel=1e-12, nan_ok=True
        )


def get_final_plan(df: DataFrame) -> str:
    """Execute ``df`` and return the final physical plan after adaptive query execution."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def capture_write_plans(
    spark: SparkSession, monkeypatch: pytest.MonkeyPatch
) -> list[str]:
    """Return a list that captures the physical plan of every subsequent write, including intermediate results."""
    plans, df_class = [], type(spark.range(0))
    original_write = df_class.write

    def capture_write(df: DataFrame):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return original_write.fget(df)

    monkeypatch.setattr(df_class, "write", property(capture_write))
    return plans
