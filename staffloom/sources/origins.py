"""Lineage tracking from published tables to their source extracts, used to detect newer extracts."""

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession

from staffloom.sources import files
from staffloom.sources.checksums import same_rows
from staffloom.sources.literals import literal_rows

KEEP_PUBLISHED_SETTING = "spark.staffloom.keepPublished"


class ExtractLineage:
    """Lineage entries, each holding a table name, an extract fingerprint and one of the extract's paths.

    An entry with a null path marks a later extract that was skipped.
    """

    def __init__(self, spark: SparkSession, entries: Iterable[Sequence] = ()):
        self._spark = spark
        self._seen: dict[str, list[tuple[str, str | None]]] = {}
        for table, fingerprint, path in entries:
            self._seen.setdefault(table, []).append((fingerprint, path))

    @property
    def entries(self) -> list[tuple[str, str, str | None]]:
        """The lineage entries as ``(table, fingerprint, path)`` tuples."""
        return [
            (table, *extract)
            for table, extracts in self._seen.items()
            for extract in extracts
        ]

    def as_table(self) -> DataFrame:
        """Return the lineage entries as a DataFrame for publishing."""
        return literal_rows(
            self._spark,
            self.entries,
            "table_name string, fingerprint string, path string",
        )

    def knows(self, table: str) -> bool:
        """Return whether lineage has been recorded for ``table``."""
        return table in self._seen

    def note(self, table: str, paths: Sequence[str]) -> None:
        """Record the extract at ``paths`` as the source of ``table``, replacing its previous entries."""
        fingerprint = files.fingerprint(self._spark, paths)
        self._seen[table] = [(fingerprint, path) for path in paths or [None]]

    def paths(self, table: str) -> list[str]:
        """Return the paths of the source extract of ``table``."""
        return [path for _, path in self._seen.get(table, []) if path]

    def is_intact(self, table: str) -> bool:
        """Return whether the source extract's files still match the recorded fingerprint."""
        fingerprint = files.fingerprint(self._spark, self.paths(table))
        return all(
            recorded == fingerprint
            for recorded, path in self._seen.get(table, [])
            if path
        )

    def is_outdated_by(
        self, table: str, paths: Sequence[str], extract_df: DataFrame
    ) -> bool:
        """Return whether the extract at ``paths`` has different rows from the source extract of ``table``.

        The fingerprint of an identical copy is recorded so that its rows are compared only once.
        """
        if (fingerprint := files.fingerprint(self._spark, paths)) in dict(
            self._seen[table]
        ):
            return False
        if self._spark.conf.get(
            KEEP_PUBLISHED_SETTING, "false"
        ) != "true" and not self._has_rows(table, extract_df):
            return True
        self._seen[table].append((fingerprint, None))
        return False

    def _has_rows(self, table: str, extract_df: DataFrame) -> bool:
        reader = self._spark.read.schema(extract_df.schema)
        return self.is_intact(table) and same_rows(
            reader.parquet(*self.paths(table)), extract_df
        )
