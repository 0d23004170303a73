"""String helpers matching the staff database's collation: case-insensitive, accent-sensitive, right-trimmed."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType


def normalize_text(text: Column | str) -> Column:
    """Lowercase ``text`` and trim trailing spaces for comparison.

    Normalization is used instead of a collation because plain strings still allow hash joins and hash aggregation.
    """
    return F.lower(F.rtrim(text))


def text_in(text: Column | str, *values: str) -> Column:
    """Check whether ``text`` matches any of ``values`` after normalization; null for null text."""
    return normalize_text(text).isin([value.rstrip(" ").lower() for value in values])


def text_length(text: Column | str) -> Column:
    """Return the length in code points, excluding trailing spaces."""
    return F.length(F.rtrim(text))


def normalize_keys(df: DataFrame, columns: Sequence[str]) -> list[Column]:
    """Return key expressions for ``columns``, normalizing strings and leaving other types unchanged."""
    schema = df.schema
    return [
        (
            normalize_text(name)
            if isinstance(schema[name].dataType, StringType)
            else F.col(name)
        )
        for name in columns
    ]


def indent_text(text: Column | str, levels: Column) -> Column:
    """Indent ``text`` by two spaces per level."""
    return F.concat(F.repeat(F.lit("  "), levels), text)


def to_json_object(*columns: Column | str) -> Column:
    """Serialize the columns as a JSON object, including null fields."""
    return F.to_json(F.struct(*columns), {"ignoreNullFields": "false"})
