"""Atomic, idempotent publishing of a job's tables to an output folder.

Parquet files are immutable, so a job writes each table to a new folder and then commits a manifest listing the
current folders of every table. Readers use the latest manifest, so they see either all of a job's tables or none.
An interrupted job leaves the previous snapshot intact, and nothing is overwritten or deleted.

    <output>/_releases/00000007.json
    <output>/tables/employees-<random name>/part-*.parquet

Run history and lineage are stored in regular tables, such as ``finished_runs`` and ``extract_origins``. Only one job
may publish to an output folder at a time.
"""

import json
import logging
from collections.abc import Callable, Mapping, Sequence
from copy import deepcopy
from dataclasses import dataclass, field
from functools import cached_property, partial
from typing import Any, NamedTuple
from uuid import NAMESPACE_URL, uuid5

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from staffloom.session import run_concurrently
from staffloom.sources import files
from staffloom.sources.extracts import extract_path, read_extract
from staffloom.sources.literals import literal_rows
from staffloom.sources.markers import Manifest, read_manifest, write_manifest
from staffloom.sources.origins import KEEP_PUBLISHED_SETTING, ExtractLineage
from staffloom.sources.schemas import COLUMNS, PUBLISHED_TYPES
from staffloom.sources.scratch import scratch_folder, scratch_scope

RUN_ID_SETTING = "spark.staffloom.runId"
FINISHED_RUNS = "finished_runs"
EXTRACT_ORIGINS = "extract_origins"

_LOG = logging.getLogger(__name__)
_ROUTE_COLUMN = "set_aside"


class ExtractChangedError(RuntimeError):
    """Raised when the current extract differs from the one a published table was built from."""


@dataclass(frozen=True)
class WriteSpec:
    """A DataFrame to publish, optionally partitioned by ``partition_by`` or bucketed by ``(count, column)``.

    ``options`` are passed to the Parquet writer.
    """

    rows: DataFrame
    partition_by: Sequence[str] = ()
    buckets: tuple[int, str] | None = None
    options: Mapping[str, str] = field(default_factory=dict)


class _Delivery(NamedTuple):
    paths: list[str]
    rows: DataFrame | None


def _catalog_name(path: str) -> str:
    return f"staffloom_{uuid5(NAMESPACE_URL, path).hex}"


def _is_external(folder: str) -> bool:
    return ":/" in folder


def _cast_to_published_types(table: str, df: DataFrame) -> DataFrame:
    return df.withColumns(
        {
            name: df[name].cast(dtype)
            for name, dtype in PUBLISHED_TYPES.get(table, {}).items()
        }
    )


class Snapshot:
    """A view of a folder's tables as of one manifest version."""

    def __init__(self, spark: SparkSession, root: str, manifest: Manifest):
        self.spark = spark
        self.root = root
        self._marker = manifest

    @classmethod
    def of(
        cls, spark: SparkSession, folder: str, version: int | None = None
    ) -> "Snapshot":
        """Load the snapshot of ``folder`` at ``version``, defaulting to the latest."""
        return cls(spark, folder, read_manifest(spark, folder, version))

    @property
    def version(self) -> int:
        """The number of releases so far."""
        return self._marker.version

    @property
    def table_names(self) -> list[str]:
        """The sorted names of the published tables."""
        return sorted(self._marker.tables)

    @property
    def records(self) -> Mapping[str, Any]:
        """Small metadata values, such as key counters, that jobs committed with their tables."""
        return dict(self._marker.records)

    def has(self, table: str) -> bool:
        """Return whether ``table`` is published in this snapshot."""
        return table in self._marker.tables

    def published(self, table: str) -> DataFrame | None:
        """Read ``table``, or return None if it is not published in this snapshot."""
        return self.read(table) if self.has(table) else None

    def read(self, table: str) -> DataFrame:
        """Read the published ``table``, falling back to its latest input if no job has published it."""
        if not self.has(table):
            return self.last_delivered(table)
        entry = self._marker.tables[table]
        if any(map(_is_external, entry["folders"])) and not self._origins.is_intact(
            table
        ):
            raise ExtractChangedError(
                f"{table} includes {self._origins.paths(table)}, which has been changed"
            )
        schema = StructType.fromJson(entry["schema"])
        if entry["buckets"]:
            return self._read_buckets(
                self._path(*entry["folders"]), schema, *entry["buckets"]
            )
        return self._read_folders(entry["folders"], schema)

    def paths(self, table: str) -> list[str]:
        """Return the folder and extract paths that ``read`` loads ``table`` from."""
        if not self.has(table):
            return self._last_delivery(table).paths
        return [self._path(folder) for folder in self._marker.tables[table]["folders"]]

    def delivered(self, table: str) -> DataFrame:
        """Read ``table`` from the latest input folder, ignoring anything published since."""
        return read_table(self.spark, [*self._marker.input_dirs, self.root][0], table)

    def last_delivered(self, table: str) -> DataFrame:
        """Like ``delivered``, but fall back to earlier input folders if the latest doesn't contain the table."""
        if (df := self._last_delivery(table).rows) is None:
            raise LookupError(f"No table {table} in {self.root} or its inputs")
        return df

    def superseded_folders(self) -> list[str]:
        """Return the folders this snapshot doesn't reference: old versions and orphans from interrupted jobs.

        Batch jobs never delete them. The output folder's owner may do so while no job or reader is using it.
        """
        return sorted(
            set(map(self._path, files.list_names(self.spark, self._path(""))))
            - self.folders_in_use()
        )

    def folders_in_use(self) -> set[str]:
        """Return the folders under ``tables`` that this snapshot references."""
        referenced = (
            folder
            for entry in self._marker.tables.values()
            for folder in entry["folders"]
        )
        return {
            self._path(folder.partition("/")[0])
            for folder in referenced
            if not _is_external(folder)
        }

    @cached_property
    def _origins(self) -> ExtractLineage:
        """The extract lineage. Safe to collect, as it has only a few rows per source table."""
        return ExtractLineage(
            self.spark,
            (
                Snapshot.read(self, EXTRACT_ORIGINS).collect()
                if self.has(EXTRACT_ORIGINS)
                else ()
            ),
        )

    def _path(self, folder: str) -> str:
        return folder if _is_external(folder) else f"{self.root}/tables/{folder}"

    def _last_delivery(self, table: str) -> _Delivery:
        for folder in [*self._marker.input_dirs, self.root]:
            if folder != self.root and (
                upstream := Snapshot.of(self.spark, folder)
            ).has(table):
                return _Delivery(upstream.paths(table), upstream.read(table))
            if table in COLUMNS and files.exists(
                self.spark, path := extract_path(folder, table)
            ):
                return _Delivery([path], read_extract(self.spark, folder, table))
        return _Delivery([], None)

    def _read_folders(self, folders: Sequence[str], schema: StructType) -> DataFrame:
        return self.spark.read.schema(schema).parquet(*map(self._path, folders))

    def _read_buckets(
        self, path: str, schema: StructType, num_buckets: int, bucket_col: str
    ) -> DataFrame:
        # Spark reads bucketing metadata only from the catalog, so a new session may need to re-register the table.
        name = _catalog_name(path)
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {name} ({schema.toDDL()}) USING parquet "
            f"CLUSTERED BY ({bucket_col}) SORTED BY ({bucket_col}) INTO {num_buckets} BUCKETS LOCATION :path",
            args={"path": path},
        )
        return self.spark.table(name)


class _JobState(Snapshot):
    """A job's view of the tables, which checks for a newer extract when reading a published table."""

    def read(self, table: str) -> DataFrame:
        """Like ``Snapshot.read``, but raise ``ExtractChangedError`` if a newer extract has different rows."""
        if self._has_newer_extract(table):
            raise ExtractChangedError(
                f"{self._last_delivery(table).paths} is not the extract that the published {table} was made from. "
                f"Load it, use a new output folder, or set {KEEP_PUBLISHED_SETTING}=true to pass over it."
            )
        return super().read(table)

    def _has_newer_extract(self, table: str) -> bool:
        if (
            not self._origins.knows(table)
            or (latest := self._last_delivery(table)).rows is None
        ):
            return False
        return self._origins.is_outdated_by(table, *latest)


class Release(_JobState):
    """The next warehouse version, staged by a job. Uncommitted writes are visible only through this object."""

    def __init__(self, base_snapshot: Snapshot):
        super().__init__(
            base_snapshot.spark, base_snapshot.root, deepcopy(base_snapshot._marker)
        )
        self._origins = ExtractLineage(
            base_snapshot.spark, base_snapshot._origins.entries
        )
        self.written: list[files.Own] = []

    def write(
        self,
        replace: Mapping[str, DataFrame | WriteSpec] | None = None,
        append: Mapping[str, DataFrame] | None = None,
    ) -> None:
        """Concurrently write new versions of the ``replace`` tables and add rows to the ``append`` tables.

        Appending to a table still backed by an extract doesn't copy it: the extract becomes the table's first folder.
        """
        replace, append = dict(replace or {}), dict(append or {})
        for table in filter(self.paths, append):
            if dict(append[table].dtypes) != dict(self.read(table).dtypes):
                raise ValueError(
                    f"The rows to append to {table} don't have its columns and types"
                )
        specs = {
            table: (
                data
                if isinstance(data, WriteSpec)
                else WriteSpec(_cast_to_published_types(table, data))
            )
            for table, data in (replace | append).items()
        }
        folders = run_concurrently(
            self.spark, *(partial(self._write_folder, *item) for item in specs.items())
        )
        for (table, spec), folder in zip(specs.items(), folders, strict=True):
            existing_paths = self.paths(table) if table in append else []
            self._enter(table, [folder], spec.rows.schema, existing_paths, spec.buckets)

    def rewrite(self, table: str, *parts: DataFrame, kept: Sequence[str] = ()) -> None:
        """Replace all of ``table`` except the ``kept`` paths with ``parts``, writing each to its own folder."""
        if unknown_paths := set(kept) - set(self.paths(table)):
            raise ValueError(
                f"Only whole folders of {table} can be kept, and not {sorted(unknown_paths)}"
            )
        folders = run_concurrently(
            self.spark,
            *(partial(self._write_folder, table, WriteSpec(part)) for part in parts),
        )
        self._enter(table, folders, parts[0].schema, kept)

    def take_newer_extract(self, table: str) -> None:
        """Reset ``table`` to a newer extract if one has arrived since it was published, even an empty one."""
        if self._has_newer_extract(table):
            self.drop(table)
            self._origins.note(table, self.paths(table))

    def drop(self, table: str) -> None:
        """Drop ``table`` from this release if it exists."""
        self._marker.tables.pop(table, None)

    def route(
        self,
        df: DataFrame,
        reason_col: str,
        table: str,
        quarantine: str,
        append: bool = False,
    ) -> DataFrame:
        """Write ``df`` in one pass, routing rows with a non-empty ``reason_col`` to the ``quarantine`` table.

        The remaining rows are written to ``table`` without that column and returned. With ``append``, both tables
        keep their existing rows.
        """
        df = _cast_to_published_types(table, df)
        flagged_df = df.withColumn(
            _ROUTE_COLUMN, (df[reason_col] != "").eqNullSafe(True)
        )
        folder = self._write_folder(
            table, WriteSpec(flagged_df, partition_by=[_ROUTE_COLUMN])
        )
        names = files.list_names(self.spark, self._path(folder))
        valid_folders, quarantine_folders = (
            [f"{folder}/{name}" for name in names if name == f"{_ROUTE_COLUMN}={flag}"]
            for flag in ("false", "true")
        )
        schema = df.drop(reason_col).schema
        self._enter(table, valid_folders, schema, self.paths(table) if append else [])
        self._enter(
            quarantine,
            quarantine_folders,
            df.schema,
            self.paths(quarantine) if append else [],
        )
        return self._read_folders(valid_folders, schema)

    def record(self, name: str, value: Any) -> None:
        """Store a small JSON value, such as a key counter, in the manifest to be committed with the tables."""
        self._marker.records[name] = value

    def _write_folder(self, table: str, spec: WriteSpec) -> str:
        folder = files.OwnedFolder(self.spark, f"{self.root}/tables", table)
        self.written.append(folder)
        writer = (
            spec.rows.write.format("parquet")
            .options(**spec.options)
            .partitionBy(*spec.partition_by)
        )
        if spec.buckets:
            num_buckets, col = spec.buckets
            writer.bucketBy(num_buckets, col).sortBy(col).saveAsTable(
                _catalog_name(folder.path), path=folder.path
            )
        else:
            writer.save(folder.path)
        return folder.name

    def _enter(
        self,
        table: str,
        folders: list[str],
        schema: StructType,
        kept: Sequence[str],
        buckets: tuple[int, str] | None = None,
    ) -> None:
        if table in COLUMNS and not self._origins.knows(table):
            self._origins.note(table, self._last_delivery(table).paths)
        self._marker.tables[table] = {
            "folders": [path.removeprefix(self._path("")) for path in kept] + folders,
            "schema": schema.toNullable().jsonValue(),
            "buckets": buckets,
        }


class Warehouse(_JobState):
    """An output folder that jobs publish to, using the extracts and feeds in ``input_dir`` as input.

    Without ``output_dir``, tables are written to a new scratch folder, making the job a dry run.
    """

    def __init__(
        self, spark: SparkSession, input_dir: str, output_dir: str | None = None
    ):
        root = files.qualify_path(spark, output_dir or scratch_folder(spark, "output"))
        super().__init__(spark, root, read_manifest(spark, root))
        self.input_dir = files.qualify_path(spark, input_dir)
        newest_first = [
            self.input_dir,
            *read_manifest(spark, self.input_dir).input_dirs,
            *self._marker.input_dirs,
        ]
        self._marker.input_dirs = list(dict.fromkeys(newest_first))

    def publish(self, build_fn: Callable[..., None], **kwargs: Any) -> Snapshot:
        """Call ``build_fn(release, **kwargs)``, commit the release on success, and return the resulting snapshot."""
        return self._publish(partial(build_fn, **kwargs))

    def publish_tables(self, **tables: DataFrame | WriteSpec) -> Snapshot:
        """Publish new versions of ``tables``."""
        return self._publish(lambda release: release.write(tables))

    def publish_once(
        self,
        job: str,
        build_fn: Callable[..., None],
        follows: Sequence[str] = (),
        **kwargs: Any,
    ) -> Snapshot:
        """Like ``publish``, but idempotent: if the same run has already completed, return its snapshot.

        A run is identified by ``job``, the input folder, ``kwargs``, ``spark.staffloom.runId`` and the input files
        of the tables in ``follows``. When one of those tables gets a new file, ``build_fn`` sees the whole table
        again and must skip the rows it has already applied.
        """
        paths = [path for table in follows for path in self._last_delivery(table).paths]
        fingerprint = files.fingerprint(self.spark, paths)
        run_id = self.spark.conf.get(RUN_ID_SETTING, None)
        run_key = json.dumps(
            [job, self.input_dir, fingerprint, kwargs, run_id],
            sort_keys=True,
            default=str,
        )
        runs = self.published(FINISHED_RUNS)
        if runs is not None and (
            previous_run := runs.filter(runs.run == run_key).first()
        ):
            _LOG.warning(
                "%s has already run on %s; set another %s to repeat it",
                job,
                self.input_dir,
                RUN_ID_SETTING,
            )
            return Snapshot.of(self.spark, self.root, previous_run.release)
        entry = literal_rows(
            self.spark, [(run_key, self.version + 1)], "run string, release int"
        )
        return self._publish(
            partial(build_fn, **kwargs),
            {FINISHED_RUNS: entry if runs is None else runs.union(entry)},
        )

    def _publish(
        self,
        build_fn: Callable[[Release], None],
        metadata: Mapping[str, DataFrame] | None = None,
    ) -> Snapshot:
        release, metadata = Release(self), dict(metadata or {})
        with scratch_scope():
            build_fn(release)
        if release._origins.entries != self._origins.entries:
            metadata[EXTRACT_ORIGINS] = release._origins.as_table()
        release.write({table: df.coalesce(1) for table, df in metadata.items()})
        if release._marker != self._marker:
            release._marker.version += 1
            release.written.append(
                write_manifest(self.spark, self.root, release._marker)
            )
            self._marker, self._origins = release._marker, release._origins
            _LOG.info("Published release %d of %s", self.version, self.root)
        snapshot = Snapshot(self.spark, self.root, self._marker)
        snapshot._origins = self._origins
        return snapshot


def read_table(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """Read ``table`` by name from a folder of extracts or from the output folder of upstream jobs."""
    return Snapshot.of(spark, folder).read(table)


def read_tables(spark: SparkSession, folder: str, *tables: str) -> list[DataFrame]:
    """Read multiple tables from a single consistent snapshot of ``folder``."""
    snapshot = Snapshot.of(spark, folder)
    return [snapshot.read(table) for table in tables]
